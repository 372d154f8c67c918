"""Exact deduplication with Patricia tries that own every distinct text.

Texts are partitioned by byte length and content hash. Within a partition full
byte strings are inserted into a compressed radix trie, whose terminal nodes
store the row that owns the text. Copies are equal bytes, never only equal
hashes.

Copies are first merged inside each Arrow batch, so a text that fills a third
of the table reaches its owner's task as one row per batch. Rows then arrive
sorted by length and hash. A trie takes the texts of a range of them, until it
holds ``TRIE_BYTES``; equal texts are neighbours, so the next trie needs none of
its texts. Spark's sort spills the rows still to come to disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.session import cut_lineage

# A trie is full at so many bytes of text and nodes; a node takes about NODE_BYTES.
TRIE_BYTES = 1 << 24
NODE_BYTES = 500

# What exact copies look like in SQL, at the settings of jobs.exact_copies.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


class PatriciaTrie:
    """Byte strings, each with the owner that inserted it first."""

    __slots__ = ("label", "owner", "branches")

    def __init__(self, label: bytes = b"", owner=None):
        self.label, self.owner, self.branches = label, owner, {}

    def insert(self, text: bytes, owner):
        """The owner of ``text``, which is ``owner`` if the text is new."""
        node, rest = self, text
        while rest:
            child = node.branches.get(rest[0])
            if child is None:
                node.branches[rest[0]] = PatriciaTrie(rest, owner)
                return owner
            if not rest.startswith(child.label):
                child = node._split(child, shared_prefix(rest, child.label))
            node, rest = child, rest[len(child.label):]
        if node.owner is None:
            node.owner = owner
        return node.owner

    def _split(self, child: PatriciaTrie, at: int) -> PatriciaTrie:
        """Put a node for the first ``at`` bytes of ``child`` above it."""
        upper = PatriciaTrie(child.label[:at])
        child.label = child.label[at:]
        upper.branches[child.label[0]] = child
        self.branches[upper.label[0]] = upper
        return upper


def shared_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _merge_batch(batch: pa.RecordBatch, smallest: bool) -> pa.RecordBatch:
    """One row per distinct text of the batch: its owner's, with the ids of all copies."""
    texts, ids = batch.column("bytes").to_pylist(), batch.column("id").to_pylist()
    copies: dict[bytes, list[int]] = {}
    for row, text in enumerate(texts):
        copies.setdefault(text, []).append(row)

    def rank(row: int) -> tuple[bool, int]:
        value = ids[row]
        return value is None, 0 if value is None else value if smallest else -value

    owners = [rows[0] if len(rows) == 1 else min(rows, key=rank) for rows in copies.values()]
    out = batch.take(pa.array(owners, pa.int64()))
    members = pa.array([[ids[r] for r in rows] for rows in copies.values()], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([*out.columns, members], [*out.schema.names, "members"])


def merged_in_batches(docs: DataFrame, id_col: str, text_col: str, keep: str) -> DataFrame:
    """The documents with copies merged within each batch, laid out for the tries.

    Columns: ``row`` (all but the text), ``id``, ``bytes`` (UTF-8; a null text
    is the empty text), ``length``, ``hash`` and ``members``. Partitions are
    sorted so that of equal texts the row to keep comes first.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    smallest = keep == "smallest"
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c != text_col],
                 F.col(text_col).isNull().alias("_no_text")).alias("row"),
        F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("bytes"),
        F.octet_length(text).alias("length"), F.xxhash64(text).alias("hash"))
    schema = T.StructType([*keyed.schema.fields,
                           T.StructField("members", T.ArrayType(T.LongType()))])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _merge_batch(batch, smallest)

    order = F.asc_nulls_last("id") if smallest else F.desc_nulls_last("id")
    return (keyed.mapInArrow(merge, schema).repartition("length", "hash")
            .sortWithinPartitions("length", "hash", order))


class _Owners:
    """Inserts sorted rows into the trie of the current range of lengths and hashes."""

    def __init__(self):
        self.branch, self.trie, self.held = None, PatriciaTrie(), 0

    def of(self, batch: pa.RecordBatch) -> tuple[list[int | None], list[bool]]:
        """Per row the id of its text's owner, and whether the row is that owner."""
        ids, first = [], []
        columns = (batch.column(c).to_pylist() for c in ("length", "hash", "bytes", "id"))
        for length, content, text, row_id in zip(*columns, strict=True):
            if (length, content) != self.branch:
                self.branch = length, content
                if self.held >= TRIE_BYTES:
                    self.trie, self.held = PatriciaTrie(), 0
            mine = [row_id]
            owner = self.trie.insert(text, mine)
            if owner is mine:
                self.held += length + 2 * NODE_BYTES
            ids.append(owner[0])
            first.append(owner is mine)
        return ids, first


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """The documents with one row of each text: that with the smallest or largest id.

    Null texts count as empty texts and as copies of them; null ids yield to
    others. If the kept id itself occurs in several rows with the same text,
    one of them stays. All columns are kept. An empty table stays empty.
    """
    rows = merged_in_batches(docs, id_col, text_col, keep)
    schema = T.StructType([rows.schema["row"], rows.schema["bytes"]])

    def owners_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = _Owners()
        for batch in batches:
            _, first = owners.of(batch)
            yield batch.select(["row", "bytes"]).filter(pa.array(first, pa.bool_()))

    text = F.when(~F.col("row._no_text"), F.col("bytes").cast("string")).alias(text_col)
    kept = rows.mapInArrow(owners_only, schema)
    return kept.select(*[text if c == text_col else F.col("row").getField(c).alias(c)
                         for c in docs.columns])


def exact_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the id of the row that stays of all rows with the same
    text. A null text is an empty text; null ids yield to others. An empty
    table gives an empty result.
    """
    rows = merged_in_batches(docs.select(id_col, text_col), id_col, text_col, keep)

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = _Owners()
        for batch in batches:
            ids, _ = owners.of(batch)
            digests = [hashlib.sha256(t).hexdigest() for t in batch.column("bytes").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.string()),
                 batch.column("members")], ["owner", "digest", "members"])

    # The tries' answer feeds both the group sizes and the rows: store it once.
    found = cut_lineage(
        rows.mapInArrow(owned, "owner long, digest string, members array<long>"), "exact-copies")
    groups = found.groupBy(F.col("owner").alias("keep_id"), F.col("digest").alias("text_sha256")) \
        .agg(F.sum(F.size("members")).cast("long").alias("group_size"))
    same = (F.col("digest") == F.col("text_sha256")) & F.col("owner").eqNullSafe(F.col("keep_id"))
    return (found.join(groups, same)
            .select(F.explode("members").alias(id_col), "keep_id", "group_size", "text_sha256")
            .select(id_col, "keep_id", "group_size",
                    F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
