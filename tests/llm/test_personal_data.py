import random
import re

from encore.llm.personal_data import (
    SpanField,
    find_spans,
    known_spans,
    luhn,
    pattern_spans,
    personal_spans,
    redact,
    redacted,
    train_span_field,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            passes = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if passes[kind]:
                out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_expressions():
    pick = random.Random(8)
    # Made up for the test: fragments that touch, nest and almost match.
    pieces = ["a.b", "@", "x-1.org", ".", "1.2.3.4", "300", "+", "(017)", " ", "-", "4111111111111111", "4111 1111", "é", "0", "\n", "+1 555-1234-77"]
    for _ in range(20_000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 12)))
        assert pattern_spans(text) == plain_spans(text), repr(text)


def made_up_texts():
    """Invented contact details and keys in filler words."""
    pick = random.Random(3)
    texts = []
    for i in range(300):
        number = "".join(pick.choices("0123456789", k=15))
        card = next(number + d for d in "0123456789" if luhn(number + d))
        key = "".join(pick.choices("0123456789abcdef", k=40))
        detail = pick.choice([f"al.{i}@mail.example.com", card, f"10.{i % 250}.3.4", f"+1 ({i % 900 + 100}) 555-{i % 9000 + 1000}", f'token = "{key}"', "version 3.2", number, "in 2024"])
        texts.append(f"some words here {detail} and more, text{pick.choice(['.', ' 7', ''])}")
    return texts


def test_field_learns_spans_and_adds_what_patterns_miss():
    texts = made_up_texts()
    field = SpanField()
    field.fit(texts[:200])
    right = sum(sorted(field.spans(t)) == sorted(known_spans(t)) for t in texts[200:])
    assert right >= 95
    key = "0af3" * 10
    base, added = find_spans(f'the token = "{key}" is mine', field)
    assert base == [] and added == [("secret", 13, 53)]
    assert redacted(f"x {key} y", [("secret", 2, 42)]) == "x <SECRET> y"


def test_columns_and_odd_rows(spark):
    texts = [*made_up_texts(), None, "", "9" * 30_000, "@" * 5_000, "a" * 100_000 + "@b.c"]
    table = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, spans string")
    field = train_span_field(table)
    from pyspark.sql import functions as F

    for r in table.select("text", personal_spans(F.col("text"), field).alias("f")).collect():
        base = pattern_spans(r.text or "")
        assert (r.f.n_email, r.f.n_ip, r.f.n_card, r.f.n_phone) == tuple([k for k, _, _ in base].count(k) for k in PATTERNS)
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(r.f.spans.split(","))
    clean = redact(table, field)
    assert clean.columns == table.columns
    for r in clean.collect():
        assert not pattern_spans(r.text or "") and r.n_chars == (None if r.text is None else len(r.text))


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert redact(table, train_span_field(table)).collect() == []


def test_copies_of_a_short_text_do_not_hide_rarer_kinds(spark):
    pick = random.Random(6)
    # Invented keys in longer texts, among many copies of one short text and short texts with other numbers.
    keys = ["".join(pick.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = ["call 5"] * 900 + [f"row {i}" for i in range(900)]
    texts += [f"{'some filler words ' * 30} token = {key} and more" for key in keys[:40]]
    field = train_span_field(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for key in keys[40:]:
        assert find_spans(f"the token = {key} is mine", field) == ([], [("secret", 12, 52)])
    assert find_spans("call 5 or row 17", field) == ([], [])


def test_long_lists_are_read_without_cuts():
    field = SpanField()
    field.fit(made_up_texts())
    # Invented numbers: every one is found wherever it stands in the list.
    numbers = [f"+1-555-{i:03}-{i:04}" for i in range(500)]
    text = " x7 ".join(numbers)
    assert [text[a:b] for _, a, b in sorted(field.spans(text), key=lambda s: s[1])] == numbers
