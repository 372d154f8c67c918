"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is the make-up of the line and of its
neighbours: letters, capitals, digits, symbols, repeated words. The chain adds
how likely good and bad lines follow each other. Forward-backward gives each
line's probability of being good, and their mean, weighted by line length, is
the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.llm.sampling import bounded_sample, fit_logistic, labelled_sample, sigmoid

TRAINING_ROWS = 6_000
# Training reads whole texts in pieces of up to so many lines, and about so many pieces in all.
PIECE_LINES = 48
TRAINING_PIECES = 8_000
BLOCK_BYTES = 1 << 21
CHAIN_CELLS = 1 << 18

SPACE, LOWER, UPPER, DIGIT, STOP, BANG, BAR, SYMBOL, OTHER = range(9)
_KIND = np.full(256, SYMBOL)
_KIND[[32, 9, 10, 11, 12, 13]] = SPACE
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = LOWER, UPPER, DIGIT, OTHER
_KIND[[*b".,;:?'\"-()"]] = STOP
_KIND[ord("!")], _KIND[ord("|")] = BANG, BAR
_POWERS = np.random.default_rng(5).integers(1, 1 << 40, 64)


@dataclass
class Lines:
    """Features of all lines of some texts, their lengths and each text's number of lines."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Lines:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        breaks = np.flatnonzero(data == 10)
        lengths = np.diff(breaks, prepend=-1) - 1
        line = np.repeat(np.arange(len(breaks)), lengths + 1)
        kinds = np.bincount(line * 9 + _KIND[data], minlength=9 * len(breaks)).reshape(-1, 9)
        kinds[:, SPACE] -= 1
        size = np.maximum(lengths, 1)
        letters = np.maximum(kinds[:, [LOWER, UPPER, OTHER]].sum(axis=1), 1)
        counts = np.array([t.count(b"\n") + 1 for t in texts])
        words, repeated = _repeated_words(data, line, np.repeat(np.arange(len(texts)), counts))
        share = kinds / size[:, None]
        own = np.column_stack((
            np.log1p(lengths) / 5, lengths == 0, share[:, [SPACE, DIGIT, STOP]], np.minimum(1, 8 * share[:, [BANG, BAR, SYMBOL]]),
            kinds[:, UPPER] / letters, repeated / np.maximum(words, 1),
            np.minimum(size / np.maximum(words, 1), 30) / 10))
        return cls(with_neighbours(own, counts), lengths, counts)


def _repeated_words(data: np.ndarray, line: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per line its words, and those equal to one of the two words before in the line's text."""
    lines = len(text)
    inside = _KIND[data] != SPACE
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.zeros(lines, int), np.zeros(lines, int)
    lengths = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1 - starts
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    marks = np.add.reduceat(data[inside] * _POWERS[offset % 64], np.cumsum(lengths) - lengths)
    again = np.zeros(len(marks), bool)
    owner = text[line[starts]]
    for back in (1, 2):
        again[back:] |= (marks[back:] == marks[:-back]) & (owner[back:] == owner[:-back])
    return (np.bincount(line[starts], minlength=lines),
            np.bincount(line[starts[again]], minlength=lines))


def with_neighbours(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features with those of the lines before and after it in its text."""
    before, after = np.zeros_like(own, float), np.zeros_like(own, float)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = 0, 0
    return np.hstack((own, before, after))


@dataclass
class Chain:
    """Padded line scores: ``good[t, d]`` for line t of the d-th longest document."""

    order: np.ndarray
    active: np.ndarray
    at: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, counts: np.ndarray) -> Chain:
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), int)
        rank[order] = np.arange(len(counts))
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        active = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left")
        return cls(order, active, (row, np.repeat(rank, counts)))

    def marginals(self, score: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good per line, and the expected number of each move.

        ``moves[i, j]`` is the log weight of state j after state i; state 1 is good.
        """
        weight = np.exp(moves)
        local = np.full((len(self.active), len(self.order), 2), 0.5)
        good = sigmoid(score)
        local[self.at] = np.column_stack((1 - good, good))
        ahead, behind = local.copy(), np.ones_like(local)
        ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            n = self.active[t]
            ahead[t, :n] *= ahead[t - 1, :n] @ weight
            ahead[t, :n] /= ahead[t, :n].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(local) - 2, -1, -1):
            n = self.active[t + 1]
            coming = local[t + 1, :n] * behind[t + 1, :n]
            pair = ahead[t, :n, :, None] * weight * coming[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[t, :n] = coming @ weight.T
            behind[t, :n] /= behind[t, :n].sum(axis=1, keepdims=True)
        both = (ahead * behind)[self.at]
        return both[:, 1] / both.sum(axis=1), expected


@dataclass
class QualityModel:
    """Feature means and scales, line weights (bias last), moves between lines, calibration."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    calibration: np.ndarray

    def line_quality(self, lines: Lines) -> np.ndarray:
        """Probability that each line is good."""
        score = ((lines.features - self.center) / self.scale) @ self.weights[:-1] + self.weights[-1]
        found, first = np.empty(len(score)), np.cumsum(lines.counts) - lines.counts
        for texts in alike_in_length(lines.counts):
            counts = lines.counts[texts]
            at = np.arange(counts.sum()) + np.repeat(first[texts] - np.cumsum(counts) + counts, counts)
            found[at] = Chain.of(counts).marginals(score[at], self.moves)[0]
        return found

    def text_quality(self, lines: Lines) -> np.ndarray:
        """Mean line quality of each text, weighted by length (an empty line weighs 1)."""
        text = np.repeat(np.arange(len(lines.counts)), lines.counts)
        weight = lines.lengths + 1
        return np.bincount(text, weight * self.line_quality(lines)) / np.bincount(text, weight)

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        """Quality of whole texts before calibration, as log odds."""
        found = [np.zeros(0)]
        for block in in_blocks(texts):
            mean = np.clip(self.text_quality(Lines.of(block)), 1e-4, 1 - 1e-4)
            found.append(np.log(mean / (1 - mean)))
        return np.concatenate(found)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.log_odds(texts) * self.calibration[0] + self.calibration[1])


def in_blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in turn, in blocks of about ``BLOCK_BYTES``."""
    ends = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]) if b > a)


def alike_in_length(counts: np.ndarray) -> Iterator[np.ndarray]:
    """The texts in groups of similar numbers of lines.

    A group's chains are padded to its longest. Together they fill at most
    ``CHAIN_CELLS``, or are one text's own.
    """
    order = np.argsort(-counts, kind="stable")
    start = 0
    while start < len(order):
        size = max(1, CHAIN_CELLS // int(counts[order[start]]))
        yield order[start:start + size]
        start += size


def piece_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each piece, and its number of lines; together they are all lines of the texts."""
    pieces = -(-counts // PIECE_LINES)
    lines = np.full(pieces.sum(), PIECE_LINES)
    lines[np.cumsum(pieces) - 1] = counts - (pieces - 1) * PIECE_LINES
    return np.repeat(np.arange(len(counts)), pieces), lines


def fit_quality_model(lines: Lines, good: np.ndarray, steps: int = 250, rate: float = 0.08,
                      ridge: float = 1e-4) -> QualityModel:
    """Maximise the likelihood of the lines' labels, which are those of their texts (Adam steps).

    The model is not calibrated yet.
    """
    center, scale = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    x = np.hstack(((lines.features - center) / scale, np.ones((len(lines.features), 1))))
    label = np.repeat(good, lines.counts)
    same = np.bincount(good.astype(int), lines.counts - 1, 2)
    chain = Chain.of(lines.counts)
    at = np.zeros(x.shape[1] + 4)
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        found, expected = chain.marginals(x @ at[:-4], at[-4:].reshape(2, 2))
        slope = np.concatenate((x.T @ (label - found), (np.diag(same) - expected).ravel()))
        slope = slope / len(x) - ridge * at
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        at = at + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(center, scale, at[:-4], at[-4:].reshape(2, 2), np.array([1.0, 0.0]))


def train_quality_model(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality",
                        id_col: str = "doc_id", most: int = TRAINING_ROWS) -> QualityModel:
    """Fit on about ``most`` labelled texts, read as a whole.

    The lines are learned in pieces, so that a long text needs no more memory
    than several short ones; if there are more than ``TRAINING_PIECES``, a
    sample of them from all parts of the texts is used. The calibration is
    fitted on the scores of the whole texts. Only line features and two numbers
    per text reach Spark's driver. Without labelled rows every text scores one
    half.
    """
    sample = labelled_sample(docs, labels, label_col, id_col, most).select(
        F.col(text_col).cast("binary").alias("text"), (F.col(label_col) == 1).cast("double").alias("good"),
        F.xxhash64(id_col).alias("key"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in in_blocks([t or b"" for t in batch.column(0).to_pylist()]):
                lines = Lines.of(block)
                text, counts = piece_counts(lines.counts)
                ends = np.append(0, np.cumsum(counts))
                width = lines.features.shape[1]
                rows = pa.array(text + done)
                piece = np.arange(len(text)) - np.searchsorted(text, text)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends * width, pa.int32()),
                                              pa.array(lines.features.ravel().astype(np.float32))),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lines.lengths)),
                     batch.column(1).take(rows), batch.column(2).take(rows), pa.array(piece)],
                    ["features", "lengths", "good", "key", "piece"])
                done += len(block)

    pieces = sample.mapInArrow(
        features, "features array<float>, lengths array<long>, good double, key long, piece long")
    rows = (bounded_sample(pieces, F.struct("key", "piece"), TRAINING_PIECES)
            .select("features", "lengths", "good").toArrow())
    if not rows.num_rows:
        width = Lines.of([b""]).features.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)),
                            np.array([1.0, 0.0]))
    lengths = rows.column("lengths").combine_chunks()
    flat = lengths.flatten().to_numpy()
    counts = np.array([len(x) for x in lengths])
    values = rows.column("features").combine_chunks().flatten().to_numpy()
    lines = Lines(values.reshape(len(flat), -1).astype(float), flat, counts)
    model = fit_quality_model(lines, rows.column("good").to_numpy())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.log_odds([t or b"" for t in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(1)], ["odds", "good"])

    scored = sample.select("text", "good").mapInArrow(whole, "odds double, good double").toArrow()
    model.calibration = fit_logistic(scored.column("odds").to_numpy()[:, None],
                                     scored.column("good").to_numpy(), ridge=0.1)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score: str = "quality_score", keep_text: bool = False) -> DataFrame:
    """The rows with the quality of the whole text, 0 to 1, in column ``score``.

    Null texts are scored as empty ones, which are one empty line. The text is
    dropped unless ``keep_text``; a column already called ``score`` is
    replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != score and (keep_text or f.name != text_col)]
    schema = T.StructType([*kept, T.StructField(score, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(texts))],
                                             schema.names)

    columns = [F.col(f.name) for f in kept]
    return docs.select(*columns, F.col(text_col).cast("binary").alias("_text")).mapInArrow(scored, schema)
