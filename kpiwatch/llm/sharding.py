"""Sharding by a weighted hash tree: regions hold racks, racks hold shards.

A row descends the tree one level at a time. At each level every child draws
``-ln(u) / weight``, where ``u`` is a hash of the row's key and the child's
name, and the smallest draw wins. A child therefore receives rows in
proportion to its weight, and its draw depends on nothing but its own name and
weight. Changing a weight moves rows only into or out of the subtree it belongs
to, and a new region takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ("region", "rack", "shard")
SLOT_BUCKETS = 512


@dataclass(frozen=True)
class Node:
    """A region, rack or shard: its number within its level, and what it holds."""

    number: int
    weight: float
    children: list[Node] = field(default_factory=list)


def _holding(number: int, children: list[Node]) -> Node:
    return Node(number, sum(c.weight for c in children), children)


def _packed(nodes: list[Node], size: int) -> list[Node]:
    return [_holding(i // size, nodes[i:i + size]) for i in range(0, len(nodes), size)]


def balanced_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> list[Node]:
    """The regions over equal shards ``0 .. shards - 1``, filled in order."""
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    leaves = [Node(i, 1.0) for i in range(shards)]
    return _packed(_packed(leaves, shards_per_rack), racks_per_region)


def grown(regions: list[Node], weight: float = 1.0) -> list[Node]:
    """The tree with one more shard, in a region of its own.

    A region of its own leaves every other weight as it was, so that rows
    move into the new shard and nowhere else.
    """
    racks = [rack for region in regions for rack in region.children]
    shard = Node(1 + max(s.number for rack in racks for s in rack.children), weight)
    rack = _holding(1 + max(r.number for r in racks), [shard])
    return [*regions, _holding(1 + max(r.number for r in regions), [rack])]


def _winner(key: Column, level: str, nodes: list[Node]) -> Column:
    """The number of the node with the smallest draw; of equal draws, the first."""
    nodes = [n for n in nodes if n.weight > 0]
    if len(nodes) == 1:
        return F.lit(nodes[0].number)

    def draw(node: Node) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}-{node.number}")), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(node.weight)

    draws = F.array(*map(draw, nodes))
    return F.element_at(F.array(*[F.lit(n.number) for n in nodes]),
                        F.array_position(draws, F.array_min(draws)).cast("int"))


def assign_shards(rows: DataFrame, key: str, regions: list[Node],
                  names: tuple[str, str, str] = LEVELS) -> DataFrame:
    """``rows`` with the region, rack and shard of each row; no row moves between tasks.

    Only the children of the chosen node are drawn. Equal keys share a shard,
    and a null key is a key like any other. Columns that already have one of
    the three ``names`` are replaced. An empty table stays empty.
    """
    at = F.col(key)
    out = rows.withColumn(names[0], _winner(at, LEVELS[0], regions))
    parents = [r for r in regions if r.weight > 0]
    for level in (1, 2):
        chosen = F.lit(None).cast("int")
        for parent in reversed(parents):
            chosen = F.when(F.col(names[level - 1]) == parent.number,
                            _winner(at, LEVELS[level], parent.children)).otherwise(chosen)
        out = out.withColumn(names[level], chosen)
        parents = [c for p in parents for c in p.children if c.weight > 0]
    return out


def number_slots(rows: DataFrame, key: str, shard: str = "shard", slot: str = "slot",
                 buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in column ``slot``.

    A shard is cut into hash buckets of its keys. Bucket sizes, summed in
    order, give the first slot of each bucket, so no task sorts a whole shard.
    The bucket table has ``shards x buckets`` rows whatever the input. Rows
    with equal keys are ordered by their other columns.
    """
    others = [F.col(c) for c in rows.columns if c not in (shard, slot, key)]
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(shard, "_bucket").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .drop("_rows"))
    within = Window.partitionBy(shard, "_bucket").orderBy(F.col(key), *others)
    return (bucketed.withColumn("_row", F.row_number().over(within))
            .join(starts, [shard, "_bucket"])
            .withColumn(slot, F.col("_start") + F.col("_row") - 1)
            .drop("_bucket", "_start", "_row"))
