"""Predefined corpus queries. Each takes a session and a directory with `documents.parquet` and `labels.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, octet_length, sha2, size

from sigmaloom.llm import records
from sigmaloom.llm.corpus import configure_for_text, text_or_empty
from sigmaloom.llm.exact_duplicates import group_exact_duplicates
from sigmaloom.llm.language import fit_language_model, identify_languages
from sigmaloom.llm.mixing import MixConfig, plan_mix
from sigmaloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from sigmaloom.llm.packing import tokenize_and_chunk, pack_examples
from sigmaloom.llm.quality import fit_quality_model, score_quality
from sigmaloom.llm.repeats import remove_repeated_substrings
from sigmaloom.llm.tokens import read_tokenizer_json
from sigmaloom.llm.toxicity import fit_severity, score_severity
from sigmaloom.session import scratch_folder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return configure_for_text(spark).read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return configure_for_text(spark).read.parquet(f"{data_dir}/labels.parquet")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity, on the scale of the grades in `labels.toxic`."""
    documents = read_documents(spark, data_dir)
    model = fit_severity(documents, read_labels(spark, data_dir))
    return score_severity(documents, model).select(
        "doc_id", "severity", "grade", "toxic"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality_model(documents, read_labels(spark, data_dir).where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's closest matching language, holding out a quarter of the documents for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `TRAINING_MIX` samples from each document."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIX).takings()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings that occur more than once."""
    cleaned = remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), window=400
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as records of byte-level BPE ids, then read them back and summarise each record."""
    path = scratch_folder(spark, "records")
    records.write_records(
        read_documents(spark, data_dir),
        path,
        read_tokenizer_json("byte_bpe_50k.json"),
        end_id=0,
    )
    stored_records = records.read_records(
        path, records.sort_index_by_file(records.read_index(spark, path))
    )
    return stored_records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle similarity of at least 0.85."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of 4,096 word BPE ids."""
    return build_sequence_layout(read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and identify the one to keep per group."""
    return group_exact_duplicates(read_documents(spark, data_dir))


def build_sequence_layout(documents: DataFrame) -> DataFrame:
    """Build the `packed_sequences` layout for the given documents, replacing each chunk's ids with a checksum."""
    chunks = tokenize_and_chunk(
        documents, read_tokenizer_json("word_bpe_49k.json"), end_id=2
    )
    packed = pack_examples(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of `doc_id` cast to a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
