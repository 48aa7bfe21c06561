"""Finds passages that repeat back to back in a text, and collapses them to their first copy.

A run is a stretch of words that repeats with some smallest period, is long
enough, and cannot be extended. Matches between a word and an earlier one lie on
the diagonal of their distance, the lag. One pass over the words grows a match
length for every active lag; when a diagonal stops matching, its run is emitted.

The table of matches stays sparse, because a lag becomes active only where the
words before match as well. Lags are grouped by powers of two, and each group
has a window longer than its lags but short enough to fit in any of their runs.
Inside a run, the nearest earlier copy of such a window lies exactly one period
back (a nearer one would give the run a smaller period). So each word has at
most one lag per group, and a text of n words takes about n log n steps however
much of it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
# The windows fit in a run of three periods or more.
MIN_PERIODS = 3


def longer_windows(ids: np.ndarray, half: int) -> np.ndarray:
    """Numbers the windows of ``2 * half`` words by their first word, equal ones alike; -1 where none equals it.

    ``ids`` holds the same for windows of ``half`` words.
    """
    longer = np.full(len(ids), -1)
    at = np.flatnonzero((ids[:-half] >= 0) & (ids[half:] >= 0))
    _, number, count = np.unique(ids[at] * len(ids) + ids[at + half], return_inverse=True, return_counts=True)
    again = count[number] > 1
    longer[at[again]] = number[again]
    return longer


def earlier_occurrences(codes: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(word, lag, window) in word order: the ``window`` words up to this one also stand ``lag`` words earlier."""
    found = []
    # The shortest window serves all smaller lags: it fits in any run of min_words, whatever its period.
    shortest = 1 << ((2 * min_words + 2) // 3).bit_length() - 1
    ids, window = np.where(np.bincount(codes)[codes] > 1, codes, -1), 1
    while 3 * window <= len(codes) and (ids >= 0).any():
        ids, window = longer_windows(ids, window), 2 * window
        if window < shortest:
            continue
        at = np.flatnonzero(ids >= 0)
        at = at[np.argsort(ids[at], kind="stable")]
        lag = np.diff(at)
        near = (np.diff(ids[at]) == 0) & (lag < window) & ((2 * lag >= window) | (window == shortest))
        found += zip((at[1:][near] + window - 1).tolist(), lag[near].tolist(), [window] * int(near.sum()))
    return sorted(found)


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start, then period."""
    runs: list[tuple[int, int, int]] = []
    matched: dict[int, int] = {}
    grown: dict[int, int] = {}
    now = -1

    def emit(ended: dict[int, int], end: int) -> None:
        for period, match in ended.items():
            length = match + period
            if length >= max(min_words, min_periods * period):
                runs.append((end - length, length, period))

    for word, lag, window in earlier_occurrences(codes, min_words):
        if word != now:
            emit(matched, now)
            matched, grown = grown, {}
            if word != now + 1:
                emit(matched, now + 1)
                matched = {}
            now = word
        grown[lag] = matched.pop(lag, window - 1) + 1
    emit(matched, now)
    emit(grown, now + 1)
    return sorted(runs)


def after_first_period(runs: list[tuple[int, int, int]], n: int) -> np.ndarray:
    """Marks the words that some run contains beyond its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """doc_id, n_words, runs and collapsed for every row of ``docs(doc_id, text)``.

    Words are split at ASCII white space. ``runs`` lists every maximal stretch
    of at least ``min_words`` words and ``min_periods`` (three or more) smallest
    periods as (start, length, period), by start, then period. ``collapsed`` is
    the text without the words that a run repeats, joined by single spaces. A
    null text has no words. Repeated rows stay; other columns are ignored.
    """
    if min_periods < 3:
        raise ValueError("a run has at least three periods")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, collapsed = [], [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                numbers: dict[bytes, int] = {}
                codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
                # Most texts repeat too few words to hold a run at all.
                runs = find_runs(codes, min_words, min_periods) if len(words) - len(numbers) >= min_words // 2 else []
                if runs:
                    words = compress(words, ~after_first_period(runs, len(words)))
                counts.append(len(codes))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(b" ".join(words).decode())
            run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(counts, pa.int64()),
                    "runs": pa.array(found, pa.list_(run)),
                    "collapsed": pa.array(collapsed, pa.string()),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        texts, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def run_report(found: DataFrame) -> DataFrame:
    """One row per row of ``collapse_runs``: its number of runs, the run with most periods, and digests.

    Of runs with equally many periods the first counts, then the one of smaller
    period; a text without runs has nulls there. ``runs_sha256`` covers a line
    ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """

    def more_periods(a, b):
        ours, theirs = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(ours > theirs, -1).when(ours < theirs, 1).otherwise(
            F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(
                F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)
            )
        )

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    strongest = F.get(F.array_sort("runs", more_periods), F.lit(0))
    return found.select("*", strongest.alias("strongest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
