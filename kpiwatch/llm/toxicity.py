"""Toxicity by a subsequence string kernel and a support vector machine.

Two words are alike in the measure that they share subsequences of three
characters; a subsequence counts less the further it is spread. An insult with
gaps or with characters put in keeps most of its subsequences and stays close
to the plain one. Landmark words span the Nyström approximation of the kernel,
and a linear support vector machine on it tells insults from other words.

The kernel is a sum over subsequences, so the trained machine folds into one
weight per subsequence. Scoring a text then looks up the weights of its own
subsequences, for all words of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.llm.sampling import fit_logistic, labelled_sample, sigmoid

DECAY = 0.7
REACH = 5
LANDMARKS = 128
TRAINING_ROWS = 8_000
CLEAN_WORDS = 30_000
CLOSE_WORDS = 20_000
LEAST_WEIGHT = 10_000
INSULT = 0.5
BLOCK_BYTES = 1 << 21

# 0: white space, 1-26: letters, 27-58: trailing UTF-8 bytes, 59: digits. Punctuation
# and leading UTF-8 bytes (-1) are dropped, so "id-iot" reads "idiot".
_CODES = np.full(256, -1)
_CODES[[32, 9, 10, 11, 12, 13, 0]] = 0
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:192] = 27 + np.arange(64) % 32
_CODES[48:58] = 59
_GAPS = [(near, far) for far in range(2, REACH + 1) for near in range(1, far)]
# Squared length of a word's subsequence vector, by word length.
_SCALE = np.array([sum(max(0, n - far) * DECAY ** (2 * far) for _, far in _GAPS)
                   for n in range(65)]) ** 0.5


@dataclass
class Words:
    """The characters of all words in a row, and where each word and text starts."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        """Words between white space; runs of single characters are read as one word."""
        codes = _CODES[np.frombuffer(b"\0" + b"\0\0".join(texts) + b"\0", np.uint8)]
        owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
        codes, owner = codes[codes >= 0], owner[codes >= 0]
        space = codes == 0
        # "i d i o t": drop a space between two words of one letter in the same text.
        middle = np.zeros(len(codes), bool)
        middle[2:-2] = (space[2:-2] & space[:-4] & space[4:] & ~space[1:-3] & ~space[3:-1]
                        & (owner[:-4] == owner[4:]))
        codes, owner = codes[~middle], owner[~middle]
        inside = codes > 0
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        lengths = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1 - starts
        return cls(codes, starts, lengths, owner[starts])

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """(first positions, subsequence numbers, decay) for every pattern of gaps."""
        left = np.zeros(len(self.codes), int)  # characters after this one in its word
        inside = np.repeat(self.starts + self.lengths, self.lengths)
        at = np.flatnonzero(self.codes)
        left[at] = inside - at - 1
        for far in range(2, REACH + 1):
            at = at[left[at] >= far]
            ends = self.codes[at] * 4096 + self.codes[at + far]
            for near in range(1, far):
                yield at, ends + self.codes[at + near] * 64, DECAY ** far

    def kernel(self, weights: np.ndarray) -> np.ndarray:
        """Per word the product of its scaled subsequence vector with ``weights``."""
        found = np.zeros(len(self.codes) + 1, np.float32)
        for at, number, decay in self.subsequences():
            found[at] += weights[number] * np.float32(decay)
        if not len(self.starts):
            return np.zeros(0)
        sums = np.add.reduceat(found, self.starts)
        return sums / np.maximum(_scale(self.lengths), 1e-9)


def _scale(lengths: np.ndarray) -> np.ndarray:
    """Beyond 64 characters the squared length grows by the same amount per character."""
    last = len(_SCALE) - 1
    step = _SCALE[last] ** 2 - _SCALE[last - 1] ** 2
    return np.sqrt(_SCALE[np.minimum(lengths, last)] ** 2 + np.maximum(lengths - last, 0) * step)


def subsequence_vector(word: bytes) -> np.ndarray:
    words, out = Words.of([word]), np.zeros(1 << 18, np.float32)
    for _, number, decay in words.subsequences():
        np.add.at(out, number, np.float32(decay))
    return out / max(1e-9, float(_scale(words.lengths[:1]).sum()))


@dataclass
class ToxicityModel:
    """Weights per subsequence, the bias, and how word scores make a text's score."""

    weights: np.ndarray
    bias: float
    text_weights: np.ndarray

    def text_features(self, texts: list[bytes]) -> np.ndarray:
        """Per text the number of insults and their number per hundred words, as logs.

        A word counts in part if its score is just above ``INSULT``.
        """
        words = Words.of(texts)
        score = words.kernel(self.weights) + self.bias
        insults = np.bincount(words.texts, np.clip((score - INSULT) / 0.3, 0, 1), len(texts))
        total = np.bincount(words.texts, minlength=len(texts))
        return np.column_stack((np.log1p(insults), np.log1p(100 * insults / np.maximum(total, 20))))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.text_features(texts) @ self.text_weights[:-1] + self.text_weights[-1])


def fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 40) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; bias last."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        rows = x[inside] * cost[inside, None].astype(np.float32)
        new = np.linalg.solve(rows.T @ x[inside] + np.eye(len(w)), rows.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_words(insults: dict[str, int], others: list[str],
              landmarks: int = LANDMARKS) -> tuple[np.ndarray, float]:
    """Weights per subsequence and bias that tell ``insults`` from ``others``.

    An insult counts by the number of sentences that it makes toxic. The most
    frequent ones and some of the other words are the landmarks.
    """
    if not insults or not others:
        return np.zeros(1 << 18, np.float32), -1.0
    marks = [w.encode() for w in [*list(insults)[:landmarks * 2 // 3], *others[:landmarks // 3]]]
    vectors = np.stack([subsequence_vector(m) for m in marks])
    values, basis = np.linalg.eigh((vectors @ vectors.T).astype(float))
    use = values > 1e-4 * values.max()
    basis = basis[:, use] / np.sqrt(values[use])
    words = [w.encode() for w in [*insults, *others]]
    read = Words.of(words)
    similar = np.zeros((len(words), len(marks)), np.float32)
    for column, vector in enumerate(vectors):
        similar[read.texts, column] = read.kernel(vector)
    y = np.array([1.0] * len(insults) + [-1.0] * len(others))
    often = np.array([*insults.values()], float)
    # Both classes weigh the same, and in a small sample enough to overcome the machine's shrinkage.
    whole = max(len(others), LEAST_WEIGHT)
    cost = np.concatenate((often * whole / often.sum(), np.full(len(others), whole / len(others))))
    svm = fit_svm(similar @ basis, y, cost)
    return ((basis @ svm[:-1]) @ vectors).astype(np.float32), float(svm[-1])


def words_of_sentences(texts: DataFrame) -> DataFrame:
    """The distinct words of every sentence: (source, toxic, sentence, word).

    Equal texts have the same ``source`` and count once. Words without three characters
    that the kernel reads have no subsequence and are left out.
    """
    sentences = texts.select(F.xxhash64("text").alias("source"), "toxic",
                             F.posexplode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence", "s"))
    beyond_ascii = F.length(F.regexp_replace("word", r"[\x00-\x7F]", ""))
    return (sentences.select("source", "toxic", "sentence", F.explode(F.split("s", r"[^\p{L}]+")).alias("word"))
            .where(F.octet_length("word") - beyond_ascii >= 3).distinct())


def toxic_sentences(said: DataFrame, words: DataFrame, certain: float) -> DataFrame:
    """Per insult the number of sentences it makes toxic: (word, n).

    A toxic text has at least one toxic sentence, but its label does not say which. Its
    sentences with words that ``certain`` or more toxic texts hold, and hardly any clean
    one, are toxic. In a text without such a word it is the one with the most telling word,
    if another toxic text holds that too.
    """
    telling = words.where((F.col("bad") >= 2) & (F.col("bad") >= 3 * F.col("good"))).select("word", "bad")
    held = said.where("toxic = 1").join(telling, "word")
    best = F.max(F.struct("bad", "word")).over(Window.partitionBy("source"))
    return (held.withColumn("best", best)
            .where((F.col("bad") >= certain) | ((F.col("best.bad") < certain) & (F.col("word") == F.col("best.word"))))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                         id_col: str = "doc_id", most: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on the sentences of about ``most`` labelled texts.

    A sentence is as toxic as its worst word. A toxic sentence therefore asks the machine
    for one word above the margin, the one that ``toxic_sentences`` finds, and a clean
    sentence for all its words below. Equal demands are merged: an insult weighs as much as
    the sentences that need it, and of the clean sentences' distinct words a hashed sample
    of about ``CLEAN_WORDS`` is used. A second fit adds the ``CLOSE_WORDS`` clean
    words that the first one takes for insults most. Only word counts and two
    numbers per text reach Spark's driver.
    """
    sample = labelled_sample(docs.where(F.col(text_col).isNotNull()), labels, label_col, id_col, most) \
        .select(F.col(text_col).alias("text"), F.col(label_col).alias("toxic"))
    said = words_of_sentences(sample).persist()
    words = (said.select("source", "toxic", "word").distinct()
             .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"),
                                  F.count_if(F.col("toxic") != 1).alias("good"))).persist()
    number = words.count()
    toxic, texts = said.select("source", "toxic").distinct().agg(
        F.count_if(F.col("toxic") == 1), F.count(F.lit(1))).first()
    # So many toxic texts and no clean one: not to be expected by chance of any of the words.
    certain = np.log(max(2, number)) / -np.log(min(max(toxic, 1) / max(texts, 2), 0.9))
    insults = {r.word: r.n for r in toxic_sentences(said, words, float(certain))
               .orderBy(F.desc("n"), "word").collect()}
    chance = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(min(1.0, CLEAN_WORDS / max(1, number)) * (1 << 20))
    others = [r.word for r in words.where((F.col("good") > 0) & chance).orderBy(F.xxhash64("word")).collect()
              if r.word not in insults]
    weights, bias = fit_words(insults, others)

    def closeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = Words.of([w.encode() for w in batch.column(0).to_pylist()])
            found = np.zeros(batch.num_rows)
            found[read.texts] = read.kernel(weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["word", "score"])

    clean = words.where((F.col("good") > 0) & (3 * F.col("good") > F.col("bad")))
    close = (clean.select("word").mapInArrow(closeness, "word string, score double")
             .orderBy(F.desc("score"), "word").limit(CLOSE_WORDS).collect())
    said.unpersist()
    words.unpersist()
    close = [r.word for r in close if r.word not in insults]
    weights, bias = fit_words(insults, list(dict.fromkeys([*others, *close])))
    model = ToxicityModel(weights, bias, np.zeros(3))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.text_features(batch.column(0).to_pylist()) if batch.num_rows else np.zeros((0, 2))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column(1)],
                                             ["insults", "share", "toxic"])

    rows = np.array([tuple(r) for r in sample.select(F.col("text").cast("binary"), F.col("toxic").cast("double"))
                     .mapInArrow(features, "insults double, share double, toxic double").collect()])
    if len(rows):
        model.text_weights = fit_logistic(rows[:, :2], rows[:, 2], ridge=0.1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score: str = "toxicity") -> DataFrame:
    """The rows with the toxicity of the whole text, 0 to 1, in column ``score`` instead of the text.

    Null and empty texts are scored like a text without words. A column
    already called ``score`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text_col, score)]
    schema = T.StructType([*kept, T.StructField(score, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(kept)).to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            found = [model.score(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *found]))], schema.names)

    columns = [F.col(f.name) for f in kept]
    return docs.select(*columns, F.col(text_col).cast("binary").alias("_text")).mapInArrow(scored, schema)
