"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last return
rows of `documents` with the schema unchanged. Null text is treated as empty, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sigmaloom.llm.corpus import configure_for_text
from sigmaloom.llm.exact_duplicates import drop_exact_duplicates
from sigmaloom.llm.mixing import mix_documents
from sigmaloom.llm.near_duplicates import drop_near_duplicates
from sigmaloom.llm.quality import drop_low_quality, fit_quality_model
from sigmaloom.llm.queries import (
    TRAINING_MIX,
    read_documents,
    read_labels,
    build_sequence_layout,
)
from sigmaloom.session import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop the rows it rejects, based on text alone."""
    return drop_low_quality(docs, fit_quality_model(docs, read_labels(spark, sf_dir)))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id (nulls last)."""
    configure_for_text(spark)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster (similarity threshold 0.8). Rows with no id or no words are also kept."""
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, preserving ids. Null is treated as its own source."""
    configure_for_text(spark)
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row into 4,096-token sequences, including repeated rows and rows with a null id."""
    configure_for_text(spark)
    return build_sequence_layout(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
