"""From raw documents to token ids: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored as Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm import jobs
from kpiwatch.llm.exact_dedup import drop_exact_copies
from kpiwatch.llm.mixing import mix_plan, taken_documents
from kpiwatch.llm.quality import score_quality, train_quality_model
from kpiwatch.llm.simhash import drop_near_duplicates
from kpiwatch.session import cut_lineage


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their quality by a model of the labelled ones."""
    model = train_quality_model(*jobs.training_tables(spark, data_dir))
    return score_quality(docs, model, score="_quality", keep_text=True)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject.

    A null text counts as an empty one; an empty table stays empty.
    """
    return with_quality(spark, docs, data_dir).where(F.col("_quality") >= jobs.GOOD_QUALITY).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the newest; null and empty texts are equal."""
    return drop_exact_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group; texts without words form one group."""
    return drop_near_duplicates(docs, shingle=3, reach=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, good ones first.

    A null source is a source of its own.
    """
    return taken_documents(docs, mix_plan(with_quality(spark, docs, data_dir), F.col("_quality")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of every document of the mix; a null text has no tokens."""
    return jobs.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages applied to the ``documents`` of a data folder, one after another."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
