"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight: the
smaller ``-ln(u) / weight``, the earlier the document comes in its source
(Efraimidis-Spirakis sampling). A source whose target exceeds its size is
first taken whole, once or more. What remains of the target is filled with
documents in key order, up to the budget.

No source is sorted whole. Keys fall into buckets of about one percent width;
the sums of the buckets show in which one the budget runs out, and only that
one is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.session import cut_lineage

BUCKETS_PER_OCTAVE = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight from 0.05 to 1: the share of letters and spaces in the text."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    share = 1 - other / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def source_targets(sources: DataFrame, weights: list[float], share: float,
                   most: float) -> DataFrame:
    """``sources`` (source, source_size) with each source's target in words.

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` times all words. A target stops at ``most`` times its
    source's size, and the excess goes to the others by weight. A source is
    full exactly if the water level, words per weight, reaches its own
    ``most * size / weight``; the level follows from running sums over the
    sources sorted by that ratio. The table has one row per source.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    rows = (sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("_cap", F.lit(float(most)) * F.col("source_size")))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    budget = F.lit(float(share)) * F.sum("source_size").over(whole)
    # The level if exactly the sources before this one are full.
    left = budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / open_weight)
    fits = F.col("_level") * F.col("_weight") <= F.col("_cap")
    level = F.min(F.when(fits, F.struct(F.col("_cap") / F.col("_weight"), F.col("_level"))))
    rows = rows.withColumn("_found", level.over(whole)["_level"])
    target = F.least(F.col("_cap"), F.coalesce(F.col("_found") * F.col("_weight"), F.col("_cap")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, quality: Column, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text", weights: tuple[float, ...] = (5.0, 2.0, 1.0),
             share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Columns: the id, ``source``, ``size`` (words), ``source_size``, ``target``
    (both of the source), ``copies`` and ``taken`` (words, copies counted).
    ``quality`` is a positive weight; null and smaller values count as 0.000001.
    The last document of a source is the one that brings it nearest to its
    target. Keys are hashes of id and seed, so reruns agree. A null source is
    a source of its own; empty texts have size 0. An empty table gives an
    empty plan.
    """
    unit = ((F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + F.lit(0.5))
            / F.lit(float(1 << 53)))
    weight = F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6))
    keyed = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), (-F.log(unit) / weight).alias("key")), "mix-keys")
    # Buckets on a log scale fit keys of any scale and keep their order.
    keyed = keyed.withColumn(
        "bucket", F.floor(F.log2("key") * BUCKETS_PER_OCTAVE).cast("int"))

    buckets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")),
                             list(weights), share, most)
    sources = (sources.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
                   F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))

    start = F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    cut = (buckets.withColumn("start", start).withColumnRenamed("source", "of")
           .join(sources, same_source).drop("of"))

    left, right = keyed.alias("doc"), cut.alias("cut")
    rows = (left.join(right, F.col("doc.source").eqNullSafe(F.col("cut.source"))
                      & (F.col("doc.bucket") == F.col("cut.bucket")))
            .select("doc.id", "doc.source", "doc.size", "doc.key", "doc.bucket", "source_size",
                    "target", "epochs", "budget", "start", "words"))
    # Without words left to take, empty documents get no extra copy either.
    outside = (F.col("start") > F.col("budget")) | (F.col("budget") <= 0)
    inside = ~outside & (F.col("start") + F.col("words") <= F.col("budget"))
    sorted_keys = (Window.partitionBy("source", "bucket").orderBy("key", "id")
                   .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("start") + F.coalesce(F.sum("size").over(sorted_keys), F.lit(0))
    border = (rows.where(~inside & ~outside)
              .withColumn("more", (before + F.col("size") / 2 <= F.col("budget")).cast("int")))
    rest = rows.where(inside | outside).withColumn("more", inside.cast("int"))
    copies = F.col("epochs") + F.col("more")
    return rest.unionByName(border).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def taken_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document as often as ``plan`` takes it, all columns kept."""
    copies = plan.where("copies > 0").select(F.col(id_col).alias("_taken_id"),
                                              F.sequence(F.lit(1), F.col("copies")).alias("_copies"))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col("_taken_id")))
            .withColumn("_copy", F.explode("_copies")).select(*docs.columns))


def mix_sources(docs: DataFrame, quality: Column, id_col: str = "doc_id",
                **settings) -> DataFrame:
    """The mixed corpus: every document as often as ``mix_plan`` takes it, all columns kept."""
    return taken_documents(docs, mix_plan(docs, quality, id_col, **settings), id_col)
