"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads each word as bytes in both directions and labels every byte
position with a probability per language. A document's probabilities are the
mean over all its positions. The state starts afresh at each word, so a word's
sums are the same wherever it stands and a task computes them once. Long words,
such as sentences in scripts without spaces, are read in overlapping pieces.
Training is plain numpy back-propagation through time on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.tables import read_table

UNKNOWN = "und"
# Documents per language that training reads, whole, chosen by a hash of their id.
TRAINING_DOCUMENTS = 150
# Longer words are read in pieces of about twice this many bytes, each of which begins in the middle of the one before.
PIECE_BYTES = 16
REMEMBERED_BYTES = 48 << 20
# What a remembered word takes besides its own bytes.
BYTES_PER_ENTRY = 160
TEXTS_AT_ONCE = 256
# Words the network reads side by side; few enough that their states stay in the processor's cache.
WORDS_AT_ONCE = 512
STATES = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as a (positions, words) matrix of bytes, framed by spaces, and a mask of the real positions."""
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    steps = int(size.max())
    text = np.frombuffer(b"".join(b" " + w.ljust(steps - 1) for w in words), np.uint8)
    return text.reshape(len(words), steps).T.astype(np.intp), np.arange(steps)[:, None] < size


class ByteNetwork:
    """Forward and backward gated recurrent layers and a softmax over ``labels`` at every position."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.weights = {}
        for way in ("on", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (256, 3 * STATES))
            self.weights[f"{way}_state"] = rng.normal(0, 0.25, (STATES, 3 * STATES))
        self.weights["out"] = rng.normal(0, 0.2, (2 * STATES, len(labels)))
        self.weights["bias"] = np.zeros((1, len(labels)))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, way: str, text: np.ndarray, mask: np.ndarray, training: bool):
        """States after each position; padding leaves the state as it is. Only training needs the gates as well."""
        h = np.zeros((text.shape[1], STATES), np.float32)
        u, states, gates = self.weights[f"{way}_state"], np.empty((*text.shape, STATES), np.float32), []
        for t in range(len(text)) if way == "on" else range(len(text) - 1, -1, -1):
            x = self.weights[f"{way}_in"][text[t]]
            zr = _sigmoid(x[:, : 2 * STATES] + h @ u[:, : 2 * STATES])
            z, r = zr[:, :STATES] * mask[t][:, None], zr[:, STATES:]
            new = np.tanh(x[:, 2 * STATES :] + (r * h) @ u[:, 2 * STATES :])
            if training:
                gates.append((t, h, z, r, new, zr[:, :STATES]))
            h = h + z * (new - h)
            states[t] = h
        return states, gates

    def positions(self, text: np.ndarray, mask: np.ndarray, training: bool = False):
        on, on_gates = self._read("on", text, mask, training)
        back, back_gates = self._read("back", text, mask, training)
        states = np.concatenate([on, back], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states, {"on": on_gates, "back": back_gates}

    def gradients(self, text: np.ndarray, mask: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over real positions, by back-propagation through time."""
        chances, states, gates = self.positions(text, mask, training=True)
        error = chances
        error[:, np.arange(text.shape[1]), target] -= 1
        error *= (mask / mask.sum())[:, :, None]
        found = {k: np.zeros_like(v) for k, v in self.weights.items()}
        found["out"] = states.reshape(-1, 2 * STATES).T @ error.reshape(-1, error.shape[2])
        found["bias"] = error.sum(axis=(0, 1))[None]
        down = error @ self.weights["out"].T
        for way, part in (("on", slice(0, STATES)), ("back", slice(STATES, None))):
            u, carried = self.weights[f"{way}_state"], 0.0
            for t, h, z, r, new, z_open in reversed(gates[way]):
                dh = down[t][:, part] + carried
                d_new = dh * z * (1 - new**2)
                d_z = dh * (new - h) * mask[t][:, None] * z_open * (1 - z_open)
                d_rh = d_new @ u[:, 2 * STATES :].T
                d_gates = np.concatenate([d_z, d_rh * h * r * (1 - r), d_new], axis=1)
                found[f"{way}_state"][:, : 2 * STATES] += h.T @ d_gates[:, : 2 * STATES]
                found[f"{way}_state"][:, 2 * STATES :] += (r * h).T @ d_new
                np.add.at(found[f"{way}_in"], text[t], d_gates)
                carried = dh * (1 - z) + d_rh * r + d_gates[:, : 2 * STATES] @ u[:, : 2 * STATES].T
        return found

    def fit(self, words: list[bytes], target: np.ndarray, steps: int = 500, batch: int = 384, seed: int = 3) -> None:
        """Adam over random batches of words, each labelled with its document's language."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(words), batch)
            found = self.gradients(*padded([words[i] for i in pick]), target[pick])
            rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """Per word the sum of its positions' probabilities, one column per language; rows sum to the positions."""
        out = np.empty((len(words), len(self.labels)), np.float32)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for k in range(0, len(order), WORDS_AT_ONCE):
            at = order[k : k + WORDS_AT_ONCE]
            text, mask = padded([words[i] for i in at])
            out[at] = (self.positions(text, mask)[0] * mask[:, :, None]).sum(axis=0)
        return out


def pieces(word: bytes) -> list[bytes]:
    """A long word in overlapping pieces of whole characters; positions in an overlap count in both."""
    if len(word) <= PIECE_BYTES:
        return [word]
    cuts = []
    for at in range(0, len(word), PIECE_BYTES):
        while word[at] & 0xC0 == 0x80:
            at -= 1
        cuts.append(at)
    cuts.append(len(word))
    return [word[a:b] for a, b in zip(cuts, cuts[2:])]


def split_words(text: str) -> list[bytes]:
    words = text.encode("utf-8", "replace").split()
    if max(map(len, words), default=0) <= PIECE_BYTES:
        return words
    return [piece for word in words for piece in pieces(word)]


class Reader:
    """Predicts whole texts, remembering the sums of words already read."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.size = 0
        self.sums = np.zeros((0, len(self.network.labels)), np.float32)

    def read(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        documents = [split_words(t) if t and any(map(str.isalpha, t)) else [] for t in texts]
        if self.size > REMEMBERED_BYTES:
            self.forget()
        new = list({w for words in documents for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.size += sum(map(len, new)) + BYTES_PER_ENTRY * len(new)
            self.sums = np.concatenate([self.sums, self.network.word_sums(new)])
        labels, scores = [], []
        for words in documents:
            if not words or not self.network.labels:
                labels.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.fromiter(map(self.known.__getitem__, words), np.intp, len(words))
            pooled = self.sums[at].sum(axis=0, dtype=np.float64)
            best = int(pooled.argmax())
            labels.append(self.network.labels[best])
            scores.append(float(min(1.0, pooled[best] / pooled.sum())))
        return labels, scores


def train_language_model(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Fits the network to up to ``per_language`` whole documents of every ``lang`` value in ``docs``."""
    docs = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= per_language)
    rows = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").orderBy("doc_id").collect()
    network = ByteNetwork(sorted({r.lang for r in rows}))
    words, target = [], []
    for r in rows:
        own = split_words(r.text)
        words += own
        target += [network.labels.index(r.lang)] * len(own)
    if words:
        network.fit(words, np.array(target))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Adds ``language`` (lang_pred string, score double) to ``docs``, from the whole ``text`` alone.

    A null text, and one without any letter, is ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(network)
        for texts in batches:
            labels, scores = [], []
            for k in range(0, len(texts), TEXTS_AT_ONCE):
                found = reader.read(texts.iloc[k : k + TEXTS_AT_ONCE].tolist())
                labels += found[0]
                scores += found[1]
            yield pd.DataFrame({"lang_pred": labels, "score": scores})

    return docs.withColumn("language", language("text"))


def keep_identified(docs: DataFrame, network: ByteNetwork, min_score: float = 0.4) -> DataFrame:
    """``docs`` without those of unknown language or with no language reaching ``min_score``."""
    named = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), network)
    known = (F.col("language.lang_pred") != UNKNOWN) & (F.col("language.score") >= min_score)
    return named.where(known).select("doc.*")


def _remainder(modulus: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth id by checksum is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    network = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score"
    )
