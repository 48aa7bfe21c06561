import re

from encore.llm.licence_texts import LICENCES
from encore.llm.licenses import ANCHORS, NAMES, PASSAGES, rarest_postings, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [
        (i, label)
        for phrase, label in NAMES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), labels


def test_scan(spark):
    texts = [
        None,
        "",
        "Released under the MIT License.",
        "MIT\nlicense, Apache-License; apache license version 2.0 and the GNU General Public License",
        "a licensed mit é license mité license É 日本 mit_license",
        "general public license " * 4000,
        "filler " * 20_000 + "mit license",
        "Licensed under CC BY-NC 4.0.",
        "the licence of this work",
        *[f"Some intro {i}. {text}; etc." for i, (_, _, text) in enumerate(LICENCES)],
    ]
    texts.append(texts[2])
    rows = [(i, t, "w", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    got = {r.doc_id: r for r in scan_licenses(table).collect()}
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(t), t
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[7].labels == "cc-by-nc" and got[8].labels == "" and got[8].score == 0
    for i, (label, _, _) in enumerate(LICENCES, 9):
        # The notice of the GPL also names it; those of its relatives do too.
        assert set(got[i].labels.split(",")) - {"gpl", "apache"} == {label} - {"gpl", "apache"} and label in got[i].labels, label


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def labels_of(spark, texts):
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [set(filter(None, r.labels.split(","))) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_licences_in_one_text_keep_all_their_labels(spark):
    whole = {label: text for label, _, text in LICENCES}
    together = [["mit", "bsd"], ["mit", "bsd", "isc", "apache", "gpl", "mpl"], list(whole)]
    texts = ["\n\n and also ".join(whole[label] for label in labels) for labels in together]
    # Rare words of other licences, scattered over a long text, with one whole licence.
    texts.append(" ".join(f"{w} filler" for w in (whole["unlicense"] + whole["bsd"]).split()) + " " + whole["isc"])
    for labels, got in zip([*together, ["isc"]], labels_of(spark, texts)):
        assert set(labels) == got - {"gpl"} | ({"gpl"} & set(labels))


def test_edited_and_shortened_licences_are_found(spark):
    granting = [p for p in PASSAGES if p.phrase]
    assert len(granting) == len(LICENCES) and all(set(ANCHORS) & set(p.phrase.split()) for p in granting)
    # The granting passage alone; the same as a wrapped comment; with two words put in before its end.
    texts = [" ".join(p.words) for p in granting]
    texts += ["/*\n" + "\n".join(f" * {' '.join(p.words[i : i + 6])}" for i in range(0, len(p.words), 6)) + "\n */" for p in granting]
    texts += [" ".join([p.words[0], "dear", "reader", *p.words[1:]]) for p in granting if p.words[0] != p.phrase.split()[0]]
    expected = [p.label for p in granting] * 2 + [p.label for p in granting if p.words[0] != p.phrase.split()[0]]
    for label, text, got in zip(expected, texts, labels_of(spark, texts)):
        assert label in got, text


def test_prose_about_licences_gets_no_label(spark):
    prose = [
        "We compared the Mozilla Public License with others in this essay.",
        "Free and unencumbered software is a phrase that lawyers like to quote.",
        "Many firms ask what redistribution and use in source and binary forms means for them.",
        "Nobody may enter except in compliance with the license of the port.",
        "The tool works for any purpose with or without fee, said the seller.",
        "Is it wise to deal in the software without restriction? Our readers disagree.",
        "A talk on creative commons attribution and its history.",
    ]
    # Whole licences beside them make the words known to the index.
    got = labels_of(spark, prose + [text for _, _, text in LICENCES])
    assert got[: len(prose)] == [set()] * len(prose)
    assert labels_of(spark, prose) == [set()] * len(prose)


def test_rare_words_are_ranked_per_passage():
    frequency = {w: 10 for p in PASSAGES for w in p.words} | {"software": 900, "obtaining": 1, "conditions": 2}
    chosen = {(w, PASSAGES[p].label) for w, p, _ in rarest_postings(frequency) if PASSAGES[p].phrase}
    assert {("obtaining", "mit"), ("conditions", "bsd")} <= chosen and ("software", "mit") not in chosen
    assert rarest_postings({}) == []
