"""Personal data in whole texts: fixed patterns, and a semi-Markov random field for what they miss.

The fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Around every digit and @ a semi-Markov conditional random field scores
whole candidate spans by features of the span, and a dynamic programme over
spans of bounded length chooses boundaries and kinds together. It is trained on
excerpts around the spans that the patterns and long keys give: a bounded number
of distinct ones of each kind, chosen from all documents.
Its spans are added where no pattern found anything.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
SECRET = "secret"
LABELS = [None, *KINDS, SECRET]
# A span has at most this many parts. Candidates are scored for STRETCH first parts at a time, and training reads that many parts at once.
SPAN_PARTS = 14
STRETCH = 64
# Distinct excerpts the field is trained on: of each kind, and without any known span.
EXCERPTS_PER_KIND = 80
EXCERPTS_WITHOUT = 300
# Characters of an excerpt on either side of its span, and of the longest span that is used.
EXCERPT_CONTEXT = 40
EXCERPT_SPAN = 4096
Span = tuple[str, int, int]

_local = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_trigger = re.compile(r"[0-9@]")
_space = re.compile(r"\s")
_parts = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_goes_on = re.compile(r"[.@-]?[A-Za-z0-9]")
_key = re.compile(r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-f0-9]{32,}(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check, by kind, then start."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _local:
            start -= 1
        match = _domain.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _ip.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _card.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _phone.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Parts (start, end) of each run of neighbouring words that hold a digit or an @.

    Parts are runs of letters and digits, and single other characters.
    """
    begin = stop = None
    match = _trigger.search(text)
    while match:
        start = match.start()
        while start > (stop or 0) and not text[start - 1].isspace():
            start -= 1
        space = _space.search(text, match.end())
        end = space.start() if space else len(text)
        if stop is not None and start - stop <= 1:
            stop = end
        else:
            if stop is not None:
                yield _in_parts(text, begin, stop)
            begin, stop = start, end
        match = _trigger.search(text, end)
    if stop is not None:
        yield _in_parts(text, begin, stop)


def _in_parts(text: str, begin: int, end: int) -> list[tuple[int, int]]:
    return [m.span() for m in _parts.finditer(text, begin, end)]


def span_features(span: str, before: str, after: str) -> list[float]:
    """Features of one candidate span as a whole, with the text just before and after it."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    letters = sum(c.isalpha() for c in span)
    n = len(digits)
    numbers = span.split(".")
    address = len(numbers) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in numbers)
    grouped = not letters and span[-1:].isdigit() and all(c in "0123456789 -" for c in span)
    name, _, domain = span.partition("@")
    word = before.rstrip(" =:\"'").rpartition(" ")[2].lower()
    return [
        1.0,
        float(address),
        float(grouped and 16 <= n <= 19 and luhn(digits)),
        float(grouped and 16 <= n <= 19),
        float(span[0] == "+" and not letters and 8 <= n <= 15 and span[-1].isdigit()),
        float(span[0] in "(0123456789" and not letters and 8 <= n <= 12 and not address and any(c in span for c in "()-")),
        float(bool(name) and "@" not in domain and 0 < domain.find(".") < len(domain) - 1 and " " not in span and span[-1].isalnum()),
        float(span.isalnum() and n > 3 and letters > 3 and len(span) >= 32),
        float(span.isalnum() and n > 3 and letters > 3 and 16 <= len(span) < 32),
        float(word in ("token", "key", "secret", "password")),
        float(word in ("phone", "tel", "call", "fax")),
        float(before[-1:].isalnum() or before[-1:] in ("+", "@")),
        float(_goes_on.match(after) is not None),
        float(n == 0),
        float(n < 8 and "@" not in span),
    ]


N_FEATURES = 15


class SpanField:
    """Weights of the whole-span features for each kind; a part outside any span scores 0."""

    def __init__(self):
        self.weights = np.zeros((len(LABELS) - 1, N_FEATURES))

    def candidates(self, text: str, parts: list[tuple[int, int]], first: int = 0) -> tuple[list[tuple[int, int]], np.ndarray]:
        """(first part, part after the last) of every candidate span that begins in the ``STRETCH`` parts from ``first``, and their features."""
        spans, features = [], []
        for i, (start, _) in enumerate(parts[first : first + STRETCH], first):
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            for j in range(i + 1, min(i + SPAN_PARTS, len(parts)) + 1):
                end = parts[j - 1][1]
                if text[end - 1].isalnum():
                    spans.append((i, j))
                    features.append(span_features(text[start:end], text[max(0, start - 24) : start], text[end : end + 2]))
        return spans, np.array(features, float).reshape(len(spans), N_FEATURES)

    def gradient(self, n: int, spans: list[tuple[int, int]], x: np.ndarray, gold: dict[tuple[int, int], int]) -> np.ndarray:
        """Features of the right spans less those expected over all segmentations (forward and backward sums)."""
        scores = x @ self.weights.T
        weight = np.exp(np.clip(scores, -30, 30)).sum(axis=1)
        ahead, behind = np.ones(n + 1), np.ones(n + 1)
        by_end: dict[int, list[int]] = {}
        by_start: dict[int, list[int]] = {}
        for k, (i, j) in enumerate(spans):
            by_end.setdefault(j, []).append(k)
            by_start.setdefault(i, []).append(k)
        for j in range(1, n + 1):
            ahead[j] = ahead[j - 1] + sum(ahead[spans[k][0]] * weight[k] for k in by_end.get(j, ()))
        for i in range(n - 1, -1, -1):
            behind[i] = behind[i + 1] + sum(behind[spans[k][1]] * weight[k] for k in by_start.get(i, ()))
        outer = np.array([ahead[i] * behind[j] for i, j in spans]) / ahead[n]
        chance = np.exp(np.clip(scores, -30, 30)) * outer[:, None]
        right = np.zeros_like(chance)
        for k, span in enumerate(spans):
            if span in gold:
                right[k, gold[span] - 1] = 1
        return (right - chance).T @ x

    def fit(self, texts: list[str], turns: int = 40) -> None:
        """Gradient ascent on the likelihood of the spans that ``known_spans`` gives, with a small quadratic penalty."""
        held = []
        for text in texts:
            gold = {(a, b): LABELS.index(kind) for kind, a, b in known_spans(text)}
            for parts in (run[k : k + STRETCH] for run in runs(text) for k in range(0, len(run), STRETCH)):
                spans, x = self.candidates(text, parts)
                if spans:
                    own = {s: gold[at] for s in spans if (at := (parts[s[0]][0], parts[s[1] - 1][1])) in gold}
                    held.append((len(parts), spans, x, own))
        step = np.zeros_like(self.weights)
        for _ in range(turns if held else 0):
            total = sum(self.gradient(*h) for h in held) / len(held) - 0.001 * self.weights
            step += total**2
            self.weights += 0.8 * total / np.sqrt(step + 1e-6)

    def spans(self, text: str) -> list[Span]:
        """The best segmentation of every run."""
        found: list[Span] = []
        for parts in runs(text):
            # Per end the spans that gain anything: first part, gain, kind.
            by_end: dict[int, list[tuple[int, float, str]]] = {}
            for first in range(0, len(parts), STRETCH):
                spans, x = self.candidates(text, parts, first)
                scores = x @ self.weights.T
                for k in np.flatnonzero((scores > 0).any(axis=1)):
                    kind = int(scores[k].argmax())
                    by_end.setdefault(spans[k][1], []).append((spans[k][0], float(scores[k, kind]), LABELS[kind + 1]))
            best: list[float] = [0.0] * (len(parts) + 1)
            back: list[tuple[int, str] | None] = [None] * (len(parts) + 1)
            for j in range(1, len(parts) + 1):
                best[j] = best[j - 1]
                for i, gain, kind in by_end.get(j, ()):
                    if best[i] + gain > best[j]:
                        best[j], back[j] = best[i] + gain, (i, kind)
            j = len(parts)
            while j:
                if back[j] is None:
                    j -= 1
                    continue
                i, kind = back[j]
                found.append((kind, parts[i][0], parts[j - 1][1]))
                j = i
        return found


def known_spans(text: str) -> list[Span]:
    """Pattern matches and long keys, without those that overlap an earlier one."""
    found = pattern_spans(text) + [(SECRET, *m.span()) for m in _key.finditer(text)]
    return _apart(sorted(found, key=lambda s: (s[1], -s[2])), [])


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans``, in their order, that overlap neither ``taken`` nor one another."""
    out, held = [], sorted((a, b) for _, a, b in taken)
    at, end = 0, 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        while at < len(held) and held[at][1] <= a:
            at += 1
        if a >= end and (at == len(held) or held[at][0] >= b):
            out.append((kind, a, b))
            end = b
    return out


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(pattern spans, added spans), each by kind, then start."""
    if not text or not _trigger.search(text):
        return [], []
    base = pattern_spans(text)
    added = _apart(field.spans(text), base)
    return base, sorted(added, key=lambda s: (LABELS.index(s[0]), s[1]))


def redacted(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"<{kind.upper()}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def excerpts(text: str) -> Iterator[tuple[str, str]]:
    """(kind, excerpt) around every known span, and with an empty kind around every other word with a digit or @."""
    known, words = known_spans(text), []
    match = _trigger.search(text)
    while match:
        space = _space.search(text, match.end())
        end = space.start() if space else len(text)
        words.append(("", match.start(), end))
        match = _trigger.search(text, end)
    for kind, a, b in known + _apart(words, known):
        if b - a <= EXCERPT_SPAN:
            before, after = text[max(0, a - EXCERPT_CONTEXT) : a], text[b : b + EXCERPT_CONTEXT]
            # Neighbouring words are whole, where there are any.
            yield kind, (before.partition(" ")[2] or before) + text[a:b] + (after.rpartition(" ")[0] or after)


def _lowest_excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each kind the distinct excerpts with the lowest hashes, as many as training can use."""
    held: dict[str, dict[str, str]] = {kind: {} for kind in ["", *KINDS, SECRET]}

    def lowest(kind: str) -> dict[str, str]:
        return dict(sorted(held[kind].items())[: EXCERPTS_PER_KIND if kind else EXCERPTS_WITHOUT])

    for batch in batches:
        for text in batch["text"]:
            for kind, excerpt in excerpts(text):
                held[kind][hashlib.blake2b(excerpt.encode("utf-8", "replace"), digest_size=8).hexdigest()] = excerpt
                if len(held[kind]) > 8 * EXCERPTS_WITHOUT:
                    held[kind] = lowest(kind)
    rows = [(kind, *item) for kind in held for item in lowest(kind).items()]
    yield pd.DataFrame(rows, columns=["kind", "hash", "excerpt"])


def train_span_field(docs: DataFrame) -> SpanField:
    """Fits a field to distinct excerpts of each kind, chosen by their hash from all documents."""
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    found = texts.mapInPandas(_lowest_excerpts, "kind string, hash string, excerpt string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("hash"))
    most = F.when(F.col("kind") == "", EXCERPTS_WITHOUT).otherwise(EXCERPTS_PER_KIND)
    chosen = found.withColumn("place", place).where(F.col("place") <= most)
    field = SpanField()
    field.fit([r.excerpt for r in sorted(chosen.collect(), key=lambda r: (r.kind, r.place))])
    return field


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def personal_spans(text: Column, field: SpanField) -> Column:
    """Per text: counts of each pattern kind, the digest of the pattern spans, and all spans as kind:start:end."""

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for one in texts:
                base, added = find_spans(one, field)
                kinds = [kind for kind, _, _ in base]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                every = sorted(base + added, key=lambda s: (LABELS.index(s[0]), s[1]))
                rows.append((*map(kinds.count, KINDS), digest, _joined(every)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return find(text)


def redact(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars``, if there, set to the new length."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redacted(t, [s for part in find_spans(t, field) for s in part]) for t in texts], dtype=object)

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.withColumn("found", personal_spans(F.col("text"), train_span_field(docs))).select("doc_id", "found.*")
