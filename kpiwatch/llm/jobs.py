"""Runnable corpus jobs: each applies one operator to a whole table of a data folder.

A data folder holds ``documents.parquet``, ``labels.parquet``,
``embeddings.parquet`` and ``pages.parquet``. Every job takes
``(spark, data_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.bpe import encode_texts, read_spec
from kpiwatch.llm.exact_dedup import exact_copy_groups
from kpiwatch.llm.html_text import extract_main_text
from kpiwatch.llm.language import detect_language, train_language_model
from kpiwatch.llm.mixing import letter_share, mix_plan
from kpiwatch.llm.phrases import collocations
from kpiwatch.llm.quality import score_quality, train_quality_model
from kpiwatch.llm.sharding import assign_shards, balanced_tree, grown, number_slots
from kpiwatch.llm.simhash import near_duplicates
from kpiwatch.llm.top_k import top_k
from kpiwatch.llm.toxicity import score_toxicity, train_toxicity_model
from kpiwatch.llm.warc import read_archives, write_archives
from kpiwatch.llm.whitening import whiten
from kpiwatch.session import new_work_dir, share_package

SHARDS = 16
GOOD_QUALITY = 0.3
TOXIC = 0.5
NEIGHBOURS = 20
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def training_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All documents' texts, and the labels outside the test fold."""
    return (read(spark, data_dir, "documents").select("doc_id", "text"),
            read(spark, data_dir, "labels").where(~held_out(5, 0)))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard once there is one more."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    tree = balanced_tree(SHARDS)
    later = ("later_region", "later_rack", "grown_shard")
    placed = assign_shards(assign_shards(docs, "doc_id", tree), "doc_id", grown(tree), later)
    return number_slots(placed.drop(*later[:2]), "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=3, reach=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model of its lines, trained on the labels."""
    docs, labels = training_tables(spark, data_dir)
    model = train_quality_model(docs, labels)
    return _predictions(score_quality(docs, model, score="score"), GOOD_QUALITY)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model of its sentences, trained on the labels."""
    docs, labels = training_tables(spark, data_dir)
    model = train_toxicity_model(docs, labels)
    return _predictions(score_toxicity(docs, model, score="score"), TOXIC)


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the test fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(4, 2)))
    found = detect_language(docs.select("doc_id", "text"), model, score="score")
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact copies of every document and the one of them that stays, the newest."""
    return exact_copy_groups(read(spark, data_dir, "documents"), keep="largest")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors closest to each twentieth vector, by integer inner product."""
    return top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens per document, and digests of its ids and of the text decoded from them."""
    spec = read_spec(tokenizer)
    decoded = encode_texts(docs.select("doc_id", "text"), spec, decoded="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token digests of every document; ``tokenizer`` defaults to the one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_digests(read(spark, data_dir, "documents"), path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read(spark, data_dir, "documents")
    return mix_plan(docs, letter_share(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 16 strongest components, decorrelated and scaled to variance one."""
    return whiten(read(spark, data_dir, "embeddings"), components=16).withColumn(
        "deviation", F.col("deviation").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Web archives of all pages, read back: size, digest and kind of every page's record.

    The archives stay in ``folder``, by default a new one under the checkpoint folder.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    files = write_archives(pages, folder or new_work_dir(spark, "web-archives"))
    return read_archives(files, payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "uri", "intact")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(read(spark, data_dir, "documents"), longest=3, least=10, top=2000)
