"""Phrase collocations: words that stand together more often than their parts predict.

Phrases are counted level by level. A phrase can only be frequent if the two
phrases one word shorter inside it are, so each level counts only what a filter of
the level below lets through; the filter has a fixed size and never hides a
frequent phrase. The counts are then kept as sorted streams. In prefix order a
phrase follows its own beginnings, in suffix order its own endings, so one pass
over each stream hands every phrase the counts of its parts and of the phrases
that extend it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.session import cut_lineage

BREAK = b"."
# Letters A-Z become small; every character that ends a piece becomes BREAK.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r",
                        b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)
CHUNK_BYTES = 1 << 18
COUNTED_AT_ONCE = 1 << 17
FILTER_BITS = 27
SPREAD = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, phrase binary, rows long"


class _WordHashes(dict):
    """64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > COUNTED_AT_ONCE:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _filter_bits(lang: str, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each phrase, given the hashes of its first words, second words and so on."""
    found = np.full(len(words[0]), xxhash.xxh64_intdigest(lang), np.uint64)
    for word in words:
        found = (found ^ found >> np.uint64(32)) * MIX + word
    found = (found ^ found >> np.uint64(32)) * MIX
    return found >> np.uint64(64 - FILTER_BITS), found & np.uint64((1 << FILTER_BITS) - 1)


def _chunks(text: bytes) -> Iterator[bytes]:
    """A text in parts of bounded size, cut only where a piece ends."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        end = text.rfind(BREAK, start, start + CHUNK_BYTES)
        if end < 0:
            end = text.find(BREAK, start + CHUNK_BYTES)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, texts joined by breaks) in parts of bounded size."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        texts = batch.column("text").cast(pa.binary())
        for lang, text in zip(batch.column("lang").to_pylist(), texts):
            for part in _chunks(text.as_py().translate(PLAIN)):
                waiting.setdefault(lang, []).append(part)
                sizes[lang] += len(part)
                if sizes[lang] > CHUNK_BYTES:
                    yield lang, BREAK.join(waiting.pop(lang))
                    del sizes[lang]
        for lang, parts in waiting.items():
            yield lang, BREAK.join(parts)


def _counter(length: int, known=None):
    """Counts phrases of ``length`` words whose parts pass the filter ``known``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held = _WordHashes(), {}, 0
        passes = np.frombuffer(known.value, np.uint8) if known else None

        def passed(bits: np.ndarray) -> np.ndarray:
            return (passes[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        def emit() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                phrases = [p for p in found if BREAK not in p]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()),
                     pa.array([found[p] for p in phrases], pa.int64())], ["lang", "phrase", "rows"])

        for lang, text in _texts(batches):
            words = text.replace(BREAK, b" . ").split()
            found = counts.setdefault(lang, Counter())
            held -= len(found)
            if length == 1:
                found.update(words)
                found[b""] += len(words) - words.count(BREAK)
            elif len(words) >= length:
                of_word = hashes.of(words)
                starts = len(words) - length + 2
                first, second = _filter_bits(lang, [of_word[i:starts + i] for i in range(length - 1)])
                inner = passed(first) & passed(second)
                found.update(b" ".join(words[i:i + length])
                             for i in np.flatnonzero(inner[:-1] & inner[1:]).tolist())
            held += len(found)
            if held > COUNTED_AT_ONCE:
                yield from emit()
                counts, held = {}, 0
        yield from emit()

    return count


def _marks(length: int):
    """Filter bits of phrases of ``length`` words."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang.setdefault(lang, []).extend(phrase.split(b" "))
            for lang, words in by_lang.items():
                bits = _filter_bits(lang, list(hashes.of(words).reshape(-1, length).T))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.unique(np.concatenate(bits)).astype(np.int64))], ["bit"])

    return mark


def _filter_of(phrases: DataFrame, length: int) -> bytes:
    """A filter that every phrase of ``phrases`` passes; its size does not depend on them."""
    cells = (phrases.select("lang", "phrase").mapInArrow(_marks(length), "bit long")
             .groupBy(F.shiftright("bit", 5).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 AS int)))").alias("bits")).toArrow())
    found = np.zeros(1 << FILTER_BITS - 5, "<u4")
    found[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return found.tobytes()


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, rows): phrases of up to ``longest`` words that occur at least ``least`` times.

    The row with the empty phrase holds the number of words of its language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text")).where("text IS NOT NULL")
    context = docs.sparkSession.sparkContext
    levels: list[DataFrame] = []
    for length in range(1, longest + 1):
        known = None
        if levels:
            known = context.broadcast(_filter_of(levels[-1].where("phrase <> X''"), length - 1))
        found = (texts.mapInArrow(_counter(length, known), COUNTS).groupBy("lang", "phrase")
                 .agg(F.sum("rows").alias("rows")).where(F.col("rows") >= least))
        levels.append(cut_lineage(found, f"phrases-{length}"))
        if known:
            known.unpersist()
    return reduce(DataFrame.union, levels).withColumn("phrase", F.col("phrase").cast("string"))


def _along(phrases: DataFrame, order: Column, parts: str, extension: str, longest: int) -> DataFrame:
    """Counts of each phrase's beginnings, and the highest count among phrases one word longer.

    ``order`` is the phrase's words, reversed for endings. The sorted stream holds a
    phrase right after its beginnings, so the last count seen of each length is the one
    wanted. Streams are split by their first two words, and single words go to every
    split of theirs, so that a frequent word does not fill a task.
    """
    split = F.when(F.size("order") == 1, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(
        F.array(F.pmod(F.xxhash64(F.get("order", F.lit(1))), F.lit(SPREAD)).cast("int")))
    stream = (phrases.withColumn("order", order).withColumn("split", F.explode(split))
              .withColumn("head", F.get("order", F.lit(0))))
    keys = ["lang", "head", "split"]
    before = Window.partitionBy(*keys).orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    length = F.size("order")
    seen = [F.last(F.when(length == n, F.col("rows")), ignorenulls=True).over(before)
            for n in range(1, longest)]
    longer = [F.when(length == n, F.max(F.when(length == n + 1, F.col("rows"))).over(
        Window.partitionBy(*keys, F.slice("order", 1, n)))) for n in range(2, longest)]
    return (stream.withColumn(parts, F.array(*seen))
            .withColumn(extension, F.coalesce(*longer, F.lit(0)))
            .where((length > 1) | (F.col("split") == 0)).drop("order", *keys[1:]))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50,
                 top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's strongest phrases.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words
    at spaces and tabs; A-Z count as small letters. A phrase has 2 to ``longest`` words of
    one piece and occurs ``a >= least`` times. Cut in two, its parts occur ``l`` and
    ``r`` times and it scores ``floor(1000000 * a * a / (l * r))``; its lowest-scoring
    cut counts, the first of equal ones. A phrase is left out if a longer one
    contains it and occurs at least ``covered`` percent as often. ``n`` is the number of
    words of the language. Equal scores rank by ``a``, then by the phrase's bytes.

    Null texts count as empty and a null language as ``und``; repeated rows count each time.
    A table without a frequent phrase gives no rows. Other columns are ignored.
    """
    counts = phrase_counts(docs, longest, least, text_col, lang_col)
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    streams = _along(phrases, F.col("words"), "starts", "after", longest)
    streams = _along(streams, F.reverse("words"), "ends", "before", longest)
    # Powers of ten hold the products exactly beyond 64 bits.
    whole = "CAST({} AS DECIMAL(15, 0))"
    cuts = F.expr(f"""array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', CAST(CAST(1000000 AS DECIMAL(7, 0)) * ({whole.format('rows')} * {whole.format('rows')})
                      div ({whole.format('starts[k - 1]')} * {whole.format('ends[size(words) - k - 1]')})
                      AS BIGINT),
        'k', k, 'l', starts[k - 1], 'r', ends[size(words) - k - 1])))""")
    scored = (streams.where(F.size("words") > 1)
              .where(100 * F.greatest("after", "before") < covered * F.col("rows"))
              .withColumn("cut", cuts)
              .select("lang", "phrase", F.col("rows").alias("a"), "cut.l", "cut.r", "cut.score"))
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(4 * SPREAD))).orderBy(*order)
    best = (scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))
    sizes = counts.where("phrase = ''").select("lang", F.col("rows").alias("n"))
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
