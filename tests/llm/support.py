"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, frame, collect_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names of columns that the operators create, used to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "severity",
        "grade",
        "toxic",
        "lang_pred",
        "rejected",
        "fingerprint",
        "label",
        "draw",
    ),
    *(
        "size",
        "start",
        "target",
        "weight",
        "key",
        "bytes",
        "copies",
        "spans",
        "kept",
        "digest",
        "keep_id",
        "group",
    ),
    *(
        "node",
        "first",
        "component",
        "n_shingles",
        "sketch",
        "length",
        "offset",
        "ids",
        "file",
        "rows",
        "bucket",
    ),
    *("row", "_row_key", "_copies", "_pool"),
)


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ka lo mi ru ten sha vor pel dun is or an",
) -> str:
    """Generate random words of one to three syllables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 200_000)

# Covers nulls in every column; empty, blank and very long texts; a duplicate row; and two texts with the same ID.
EDGE_CASE_ROWS = [
    (1, None, "xx", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "xx", None),
    (4, generate_text(4, 120), "xx", "b"),
    (4, generate_text(4, 120), "xx", "b"),
    (5, generate_text(5, 90), "yy", None),
    (5, generate_text(55, 80), "yy", "b"),
    (None, generate_text(6, 70), "yy", "b"),
    (None, None, None, None),
    (-(2**63), "Ünïcödé 製品 🙂 \x00 <|endoftext|>", "yy", "é"),
    (2**63 - 1, LONG_TEXT, "xx", "a"),
]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple | str | None]
) -> DataFrame:
    """Build a `DOCUMENTS_SCHEMA` DataFrame. Tuples may omit trailing columns; a bare text uses its index as its ID."""
    columns = ("doc_id", "text", "lang", "source")
    tuples = (
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    )
    return frame(
        spark,
        [dict(zip(columns, row, strict=False)) for row in tuples],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `EDGE_CASE_ROWS` with `CONFLICTING_COLUMNS` added."""
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))
    )


def make_labels(
    spark: SparkSession, label_col: str, labels: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    return frame(
        spark,
        [{"doc_id": doc_id, label_col: label} for doc_id, label in labels],
        f"doc_id bigint, {label_col} int",
    )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows(collect_tuples(result), expected.fetchall())
