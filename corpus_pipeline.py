"""From raw documents to packed training sequences.

``run`` applies the stages in order to the ``documents`` table of a folder. Each
stage takes (spark, docs, tables_dir); its result is written under the shared
checkpoint folder and read back as the next stage's documents. All stages but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankspark.llm.decontamination import find_leaks
from bankspark.llm.frames import broadcast_if_small, materialise
from bankspark.llm.packing import pack_documents
from bankspark.llm.quality import fit_quality
from bankspark.llm.queries import QUALITY_THRESHOLD
from bankspark.llm.simhash import near_duplicates
from bankspark.llm.tokens import default_tokenizer
from bankspark.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are scored like any other."""
    model = fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(model.score(F.col("text")) >= QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A row that repeats another's id and text goes too. Rows without an id stay,
    unless their text repeats.
    """
    groups = materialise(near_duplicates(docs).select("doc_id", "component_id"), "pipeline-groups")
    copies = broadcast_if_small(groups.where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows without an id stay."""
    leaks = materialise(find_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))), "pipeline-leaks")
    return docs.join(broadcast_if_small(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into full training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
