"""Turn raw documents into packed training sequences: quality and toxicity filters, near-deduplication, packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. The three filters
return the retained rows unchanged, and the last stage returns the packing manifest. An empty input gives an empty
output. See each operator for how it handles null texts, duplicate rows and extra columns.

Stages that run Python default to small Arrow batches, unless the session already sets a batch size. Python workers
are reused across stages, so their memory usage accumulates on an executor.
"""

from pyspark.sql import DataFrame, SparkSession

from docklake.llm.quality import filter_by_quality
from docklake.llm.queries import (
    SMALL_BATCH_CONF,
    TOXIC_THRESHOLD,
    build_packing_manifest,
    read_table,
    train_toxicity_chain,
)
from docklake.llm.simhash import drop_near_duplicates
from docklake.llm.toxicity import drop_toxic_documents
from docklake.scratch import discarding_intermediates, scratch_path
from docklake.session import apply_defaults


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or likely junk."""
    return filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The classifier trains on the labelled corpus, including rows that earlier stages dropped."""
    apply_defaults(spark, SMALL_BATCH_CONF)
    return drop_toxic_documents(
        docs, train_toxicity_chain(spark, sf_dir), ["toxic"], TOXIC_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    apply_defaults(spark, SMALL_BATCH_CONF)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    apply_defaults(spark, SMALL_BATCH_CONF)
    return build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `PIPELINE_STAGES` on the corpus. Each output is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        path = scratch_path(spark, name)
        with discarding_intermediates():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
