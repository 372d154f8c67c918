"""SimHash near-duplicates found with vantage-point trees.

Every text gets a 64-bit fingerprint of its word shingles, and fingerprints
that differ in few bits link their documents. Distinct fingerprints are
partitioned by a vantage-point tree: each inner node holds a vantage point and
a distance, and sends closer fingerprints left and the others right. The
triangle inequality bounds which fingerprints can have a partner on the other
side; those visit it too. Each leaf of the tree is one shard, in which a
second tree finds the exact pairs.

A shard returns one link per fingerprint, to the smallest one of its group, so
large groups never turn into all their pairs. Components of the links are
found by Spark joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.session import cut_lineage

HASH_SEED = 42
# Every split makes border points visit more shards. So there are about 16, unless
# they would then be too small to be worth a task or too large for its memory.
SHARDS = 16
SHARD_FINGERPRINTS = (1 << 14, 1 << 20)
SAMPLE_FINGERPRINTS = 50_000
LEAF_PAIRS = 1 << 22

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set if over half of its shingle hashes set it.

    A-Z is lower-cased, words split at ASCII white space. A text with fewer
    words than a shingle is one shingle; without words the result is 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    count = max(1, len(words) - shingle + 1)
    ends = (starts + lengths)[len(words) - count:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts[:count].tolist(), ends.tolist(), strict=True)],
                         np.uint64, count)
    columns = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    seen = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256)
    bits = (seen @ _BITS.astype(np.int64)) * 2 > count
    return int(np.packbits(bits.ravel(), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fp) per document; ``fp`` holds the 64 bits as a signed long."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t or b"", shingle)
                                  for t in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["id", "fp"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(fingerprints, "id long, fp long"))


def distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


@dataclass
class Split:
    """An inner node: ``left`` holds what lies within ``radius`` of ``vantage``."""

    vantage: np.uint64
    radius: int
    left: Split | int = 0
    right: Split | int = 0


def best_split(sample: np.ndarray, reach: int, tries: int = 12) -> Split | None:
    """The vantage point and radius that cut the sample with the fewest on the border.

    Each side keeps at least a quarter of the sample; None if no vantage point
    tried can do that.
    """
    best, fewest = None, None
    for vantage in sample[np.linspace(0, len(sample) - 1, tries).astype(int)]:
        within = np.cumsum(np.bincount(distance(sample, vantage), minlength=65 + reach))
        for radius in range(64):
            if len(sample) <= 4 * within[radius] <= 3 * len(sample):
                border = within[radius + reach] - (within[radius - reach] if radius >= reach else 0)
                if fewest is None or border < fewest:
                    best, fewest = Split(vantage, radius), border
    return best


def grow_tree(sample: np.ndarray, shards: int, reach: int) -> tuple[Split | int, int]:
    """A vantage-point tree with up to ``shards`` leaves, numbered from 0, and their count."""
    leaves = 0

    def grow(part: np.ndarray, wanted: int) -> Split | int:
        nonlocal leaves
        split = best_split(part, reach) if wanted > 1 and len(part) >= 8 else None
        if split is None:
            leaves += 1
            return leaves - 1
        near = distance(part, split.vantage) <= split.radius
        left = min(wanted - 1, max(1, round(wanted * near.mean())))
        split.left, split.right = grow(part[near], left), grow(part[~near], wanted - left)
        return split

    return grow(sample, shards), leaves


def route(tree: Split | int, points: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """Where points live and which other shards they must visit.

    Returns row numbers, shards and whether the shard is the point's home. A
    pair split by a node is found on its right side: the left point visits if
    its distance allows a partner beyond the radius. Visitors go on to every
    side that can hold a partner.
    """
    found: list[tuple[np.ndarray, int, np.ndarray]] = []
    todo = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, rows, home = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            found.append((rows, node, home))
            continue
        far = distance(points[rows], node.vantage).astype(int)
        near = far <= node.radius
        left = np.where(home, near, far <= node.radius + reach)
        right = far > node.radius - reach
        todo.append((node.left, rows[left], home[left]))
        right = np.where(home & ~near, True, right)
        todo.append((node.right, rows[right], (home & ~near)[right]))
    return (np.concatenate([f[0] for f in found]),
            np.concatenate([np.full(len(f[0]), f[1], np.int32) for f in found]),
            np.concatenate([f[2] for f in found]))


class Groups:
    """Union-find over row numbers; the smallest member names its group."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join each ``a`` with its ``b`` by hooking roots until nothing changes."""
        parent = self.parent
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))

    def roots(self, rows: np.ndarray) -> np.ndarray:
        at = self.parent[rows]
        while True:
            up = self.parent[at]
            if np.array_equal(up, at):
                self.parent[rows] = at
                return at
            at = up


def link_close(points: np.ndarray, reach: int) -> np.ndarray:
    """Per point the first point of its group, where points within ``reach`` bits are linked.

    A vantage-point tree prunes by the triangle inequality until few pairs are
    left to compare. Where points lie too close together for a split, every
    neighbour within reach is looked up instead if that is less work.
    """
    groups = Groups(len(points))
    todo = [(np.arange(len(points)), np.arange(len(points)))]
    while todo:
        mine, others = todo.pop()  # pairs between the two lists are still to be found
        if not len(mine) or not len(others):
            continue
        split = None
        if len(mine) * len(others) > LEAF_PAIRS:
            split = best_split(points[others[:: max(1, len(others) // 2000)]], reach, 6)
        if split is None:
            _compare(points, mine, others, reach, groups)
            continue
        a, b = (distance(points[x], split.vantage).astype(int) for x in (mine, others))
        todo.append((mine[a <= split.radius + reach], others[b <= split.radius]))
        todo.append((mine[a > split.radius - reach], others[b > split.radius]))
    return groups.roots(np.arange(len(points)))


def _compare(points: np.ndarray, mine: np.ndarray, others: np.ndarray, reach: int,
             groups: Groups) -> None:
    masks = flips(reach)
    if min(len(mine), len(others)) > 16 * len(masks):
        order = others[np.argsort(points[others])]
        known = points[order]
        for mask in masks:
            wanted = points[mine] ^ mask
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            groups.link(mine[hit], order[at[hit]])
        return
    step = max(1, LEAF_PAIRS // len(others))
    for start in range(0, len(mine), step):
        block = mine[start:start + step]
        a, b = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[others]) <= reach)
        groups.link(block[a], others[b])


def flips(reach: int) -> np.ndarray:
    """Every 64-bit mask with one to ``reach`` bits set."""
    masks = {0}
    for _ in range(reach):
        masks |= {m | 1 << b for m in masks for b in range(64)}
    return np.array(sorted(masks - {0}), np.uint64)


def shard_count(fingerprints: int) -> int:
    """How many shards to deal distinct fingerprints into."""
    least, most = SHARD_FINGERPRINTS
    return -(-fingerprints // min(most, max(least, fingerprints // SHARDS)))


def fingerprint_links(prints: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``reach`` bits.

    ``prints`` has one row per distinct ``fp``. The top of the tree is built
    from a sample of at most about ``SAMPLE_FINGERPRINTS``; it decides only how
    evenly the shards are filled, never which pairs are found.
    """
    total = prints.count()
    shards = shard_count(total)
    share = int(min(1.0, SAMPLE_FINGERPRINTS / max(1, total)) * (1 << 31))
    drawn = F.pmod(F.xxhash64("fp", F.lit("sample")), F.lit(1 << 31)) < share
    sample = np.array(sorted(r.fp for r in prints.where(drawn).collect()) if shards > 1 else [],
                      np.int64).view(np.uint64)
    np.random.default_rng(0).shuffle(sample)
    tree, _ = grow_tree(sample, shards, reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column(0).to_numpy().view(np.uint64)
                rows, shard, _ = route(tree, points, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(points[rows].view(np.int64))], ["shard", "fp"])

    def link(shard: pa.Table) -> pa.Table:
        points = np.sort(shard.column("fp").to_numpy().view(np.uint64))
        first = points[link_close(points, reach)]
        linked = first != points
        return pa.table({"a": points[linked].view(np.int64), "b": first[linked].view(np.int64)})

    dealt = prints.select("fp").mapInArrow(deal, "shard int, fp long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def connected(links: DataFrame, rounds: int = 60) -> DataFrame:
    """(node, root) for every node of the links; all nodes of a component share the root.

    Each round hooks every node's larger neighbours, then the node itself, to
    its smallest neighbour, until only stars are left.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    for _ in range(rounds):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = (both.where("b > a").join(lowest, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = cut_lineage(large, "links")
        smallest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = (large.join(smallest, F.col("a") == F.col("node"))
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("e")).select("e.*").where("a != b").distinct())
        small = cut_lineage(small, "links")
        # Stars only: no node hangs on two others, and no root hangs on anything.
        roots = small.select(F.col("b").alias("a")).distinct()
        clash = (small.groupBy("a").count().where("count > 1").select("a")
                 .union(small.join(roots, "a", "left_semi").select("a")))
        edges = small
        if clash.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, reach: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``reach`` bits are linked,
    and ``component_id`` is the smallest id reachable over links. ``fingerprint``
    is written in 16 hex digits. Null texts and texts without words have
    fingerprint zero and are linked like any other. Rows with a null id take
    part but never name a component with another id in it.
    """
    rows = cut_lineage(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = cut_lineage(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-prints")
    roots = connected(fingerprint_links(prints, reach))
    placed = (prints.join(roots, F.col("fp") == F.col("node"), "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, reach: int = 2) -> DataFrame:
    """The documents with one of each near-duplicate group: that with the smallest id.

    All columns are kept. Rows that repeat the id of a kept row stay with it.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, reach)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))) \
        .select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")), "left_semi")
