"""Language identification with a string kernel and ridge regression.

Two texts are alike in the measure that the same n-grams occur in both: the
blended-spectrum presence kernel counts the shared n-grams of 1 to 3 bytes,
normalised by the texts' own counts. A few landmark texts per language span
the Nyström approximation of the kernel, and one ridge regression per language
scores a text against the rest. Scoring a batch is a product of its presence
matrix with one matrix of weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.llm.sampling import sample_with_rare

UNDETERMINED = "und"
SPECTRUM = 1 << 13
TRAINING_ROWS = 6_000
RARE_ROWS = 100
PASSAGE_BYTES = 300
LANDMARKS = 256
BLOCK_BYTES = 1 << 22

# Lower-cases A-Z; digits, punctuation and controls all become a space.
_PLAIN = np.full(256, 32, np.int64)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def presence(texts: list[bytes]) -> np.ndarray:
    """One row per text: which hashed n-grams of 1, 2 and 3 bytes occur in it, scaled to length 1.

    Runs of spaces count as one; texts are framed by spaces, so that word
    starts and ends are n-grams of their own.
    """
    out = np.zeros((len(texts), SPECTRUM), np.float32)
    framed = b"  ".join([b"", *texts, b""])
    codes = _PLAIN[np.frombuffer(framed, np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    owner = np.append(owner, [len(texts) - 1] * 2)
    stay = np.ones(len(codes), bool)
    stay[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    codes, owner = codes[stay], owner[stay]
    grams = codes.copy()
    for n in range(3):
        if n:
            grams = grams[:-1] * 257 + codes[n:]
        out[owner[:len(grams)], (grams * 2654435761 + n >> 7) % SPECTRUM] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """The languages and one column of n-gram weights for each; the last row is the bias."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        return presence(texts) @ self.weights[:-1] + self.weights[-1]


def unpacked(rows: np.ndarray) -> np.ndarray:
    """Presence rows, scaled to length 1, of texts whose n-grams are packed as bits."""
    out = np.unpackbits(rows, axis=1).astype(np.float32)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit_language_model(grams: np.ndarray, languages: list[str], landmarks: int = LANDMARKS,
                       ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, over Nyström features.

    ``grams`` holds a row of packed bits per text, one for each n-gram that occurs. Landmarks are
    taken in turn from each language. Since the kernel is a
    product of presence rows, landmarks and regression fold into one weight
    per n-gram.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SPECTRUM + 1, 0), np.float32))
    labels = np.array([names.index(x) for x in languages])
    turn = np.zeros(len(labels), int)
    for label in range(len(names)):
        turn[labels == label] = np.arange((labels == label).sum())
    marks = unpacked(grams[np.argsort(turn, kind="stable")[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    use = values > 1e-6 * values.max()
    basis = (marks.T @ (vectors[:, use] / np.sqrt(values[use]))).astype(np.float32)
    features = np.ones((len(grams), basis.shape[1] + 1))
    for i in range(0, len(grams), 256):  # presence rows are wide: keep one block of them
        features[i:i + 256, :-1] = unpacked(grams[i:i + 256]) @ basis
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    weight = (1 / np.bincount(labels))[labels][:, None] * len(labels) / len(names)
    gram = (features * weight).T @ features + ridge * len(labels) / 100 * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (weight * targets))
    return LanguageModel(names, np.vstack([basis @ solved[:-1], solved[-1:]]).astype(np.float32))


def passage(text: bytes) -> bytes:
    """A short part of a text, its place and length chosen by the text's checksum."""
    chosen = zlib.crc32(text)
    size = 20 + chosen % (PASSAGE_BYTES - 20)
    start = (chosen >> 8) % max(1, len(text) - size)
    return text[start:start + size]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of every whole text and of a short passage of it, as bits."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for rows in in_blocks(range(len(texts)), [len(t) for t in texts], BLOCK_BYTES, 256):
            both = [t for i in rows for t in (texts[i], passage(texts[i]))]
            bits = np.packbits(presence(both) > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(np.repeat(rows, 2))), pa.array(map(bytes, bits), pa.binary())],
                ["lang", "grams"])


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         id_col: str = "doc_id", most: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``most`` whole texts with a language.

    Of a language too rare for that, about ``RARE_ROWS`` rows are used, or all
    it has, so that it is known however large the table is.

    Each text also teaches by a short passage, so that short texts are recognised too. Only
    a bit per n-gram reaches Spark's driver, whatever the length of a text.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = (sample_with_rare(known, F.col(id_col), lang_col, most, RARE_ROWS)
            .select(F.col(text_col).cast("binary").alias("text"), F.col(lang_col).alias("lang"))
            .mapInArrow(_packed, "lang string, grams binary").toArrow())
    grams = np.frombuffer(b"".join(rows.column("grams").to_pylist()), np.uint8)
    return fit_language_model(grams.reshape(-1, SPECTRUM // 8), rows.column("lang").to_pylist())


def detect_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    lang: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """The rows with the predicted language of the whole text and its score instead of the text.

    The score is the softmax of the regressions, 0 to 1. Null texts, texts
    without a letter and all texts under an empty model are ``und`` with
    score 0. Columns that already have the new names are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text_col, lang, score)]
    schema = T.StructType([*kept, T.StructField(lang, T.StringType()),
                           T.StructField(score, T.DoubleType())])

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            names = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            readable = [i for i, t in enumerate(texts) if t] if model.languages else []
            for rows in in_blocks(readable, [len(texts[i]) for i in readable], BLOCK_BYTES, 256):
                found = model.score([texts[i] for i in rows])
                best = found.argmax(axis=1)
                names[rows] = np.array(model.languages, object)[best]
                scores[rows] = 1 / np.exp(4 * (found - found.max(axis=1, keepdims=True))).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], schema.names)

    letters = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary"))
    return docs.select(*[F.col(f.name) for f in kept], letters.alias("_text")).mapInArrow(detect, schema)


def in_blocks(rows: Iterable[int], sizes: list[int], most: int, count: int) -> Iterator[list[int]]:
    """``rows`` in blocks of up to ``count`` rows and about ``most`` in total size."""
    block, held = [], 0
    for row, size in zip(rows, sizes, strict=True):
        if block and (held + size > most or len(block) == count):
            yield block
            block, held = [], 0
        block.append(row)
        held += size
    if block:
        yield block
