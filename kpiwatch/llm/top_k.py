"""Exact top-k search by selecting on score histograms.

Queries are sent to the candidates in groups of bounded size, and each batch of
candidates is scored by matrix products where it lies. Histograms of the scores, summed over all
batches, show in which bin each query's k-th highest score lies; that bin is cut
into finer bins until it holds a single score. A last pass keeps what reaches
it and breaks ties by id. Only histograms and the pairs kept are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.session import cut_lineage

QUERY_GROUP = 1 << 15
BINS = 256
SCORED_AT_ONCE = 1 << 21

# The search of jobs.nearest_vectors in SQL.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def whole_components(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` for every component; null if the vector or a component is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _scores(queries: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(query rows, scores, whether each is a real pair) for bounded blocks of queries.

    Products run in floating point only where that is exact.
    """
    q, c = as_matrix(queries.column("vector")), as_matrix(candidates.column("vector"))
    width = min(q.shape[1], c.shape[1])
    q, c = q[:, :width], c[:, :width]
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * width
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    q, c = q.astype(kind), np.ascontiguousarray(c.astype(kind).T)
    query_ids = queries.column("id").to_numpy()
    ids = candidates.column("id").to_numpy()
    own = np.isin(query_ids, ids)
    step = max(1, SCORED_AT_ONCE // max(1, len(ids)))
    for start in range(0, len(q), step):
        rows = slice(start, start + step)
        real = np.ones((len(query_ids[rows]), len(ids)), bool)
        for row in np.flatnonzero(own[rows]):
            real[row] = ids != query_ids[rows][row]
        yield rows, (q[rows] @ c).astype(np.int64), real


def _histogram(k: int):
    """Counts of scores by bin, from the top down to the bin where the batch alone has ``k``."""

    def count(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        low, high, width = (queries.column(c).to_numpy() for c in ("low", "high", "width"))
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        for rows, scores, real in _scores(queries, candidates):
            bins = (scores - low[rows, None]) // width[rows, None]
            row, column = np.nonzero(real & (bins >= 0) & (scores <= high[rows, None]))
            counts = np.bincount(row * BINS + bins[row, column], minlength=len(scores) * BINS)
            counts = counts.reshape(-1, BINS)
            higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            row, bin_ = np.nonzero((counts > 0) & (higher < k))
            found.append((row + rows.start, bin_, counts[row, bin_]))
        query, bin_, rows = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query": query, "bin": bin_.astype(np.int64), "rows": rows.astype(np.int64)})

    return count


def _reaching(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Pairs above the k-th score, and of those equal to it the smallest ids still needed."""
    low, missing = (queries.column(c).to_numpy() for c in ("low", "missing"))
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    candidates = candidates.sort_by("id")
    names = candidates.column("id").to_numpy()
    for rows, scores, real in _scores(queries, candidates):
        border = real & (scores == low[rows, None])
        border &= np.cumsum(border, axis=1) <= missing[rows, None]
        row, column = np.nonzero(border | real & (scores > low[rows, None]))
        found.append((row + rows.start, names[column], scores[row, column]))
    query, other, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query": query, "vec_id": other, "score": score})


def _against_all(candidates: DataFrame, queries: pa.Table, function, schema: str) -> DataFrame:
    """``function`` of the queries and each batch of candidates; nothing but its result moves."""
    sent = candidates.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(sent.value, pa.Table.from_batches([batch])).to_batches()

    return candidates.select("id", "vector").mapInArrow(run, schema)


def _group_top_k(candidates: DataFrame, queries: pa.Table, k: int, norm: float) -> DataFrame:
    """(query_id, rank, vec_id, score) for one group of queries, known by their position in it."""
    # No score lies beyond the product of the lengths.
    lengths = np.sqrt((as_matrix(queries.column("vector")).astype(float) ** 2).sum(axis=1))
    high = np.ceil(lengths * norm).astype(np.int64) + 1
    low, above = -high, np.zeros(len(high), np.int64)
    higher = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    while (high > low).any():
        width = -((low - high - 1) // BINS)
        asked = queries.append_column("low", pa.array(low)).append_column("high", pa.array(high)).append_column(
            "width", pa.array(width))
        bins = (_against_all(candidates, asked, _histogram(k), "query long, bin long, rows long")
                .groupBy("query", "bin").agg(F.sum("rows").alias("rows"))
                .select("query", "bin", F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("over"))
                .where(F.col("over") < k).toArrow().sort_by([("query", "ascending"), ("bin", "ascending")]))
        at, bin_, over = (bins.column(c).to_numpy() for c in ("query", "bin", "over"))
        # The lowest bin that is reached before k scores lie above it holds the k-th score.
        reached = over < (k - above)[at]
        at, first = np.unique(at[reached], return_index=True)
        queries, low, width, above = queries.take(pa.array(at)), low[at], width[at], above[at]
        low = low + bin_[reached][first] * width
        high, above = low + width - 1, above + over[reached][first]
    asked = queries.append_column("low", pa.array(low)).append_column("missing", pa.array(k - above))
    names = candidates.sparkSession.createDataFrame(pa.table(
        {"query": np.arange(queries.num_rows), "query_id": queries.column("id")}))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    pairs = (_against_all(candidates, asked, _reaching, "query long, vec_id long, score long")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return pairs.join(names, "query").select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products.

    Components count as ``floor(scale * x)``. Every other row is a candidate;
    equal scores go to the smaller id, and with fewer candidates all are
    returned. Rows with a null id, a null vector, or a null or non-finite
    component take no part. A shorter vector counts as one that ends in zeros. A
    query that is repeated is answered each time; an empty table gives no rows.
    """
    rows = cut_lineage(
        vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
                       whole_components(F.col(vector_col), scale).alias("vector"))
        .where("id IS NOT NULL AND vector IS NOT NULL"), "vectors")
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size = rows.agg(F.count_if("asks").alias("queries"), F.max(F.sqrt(squared)).alias("norm")).first()
    groups = -(-size.queries // QUERY_GROUP) or 1
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    asked = (rows.where(F.col("asks") & (group == g)).select("id", "vector").toArrow() for g in range(groups))
    found = [cut_lineage(_group_top_k(rows, queries, k, size.norm or 0.0), "top-k") for queries in asked]
    return reduce(DataFrame.union, found)
