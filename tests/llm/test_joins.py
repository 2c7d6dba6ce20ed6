"""Test that size-aware joins match a plain join, whichever strategy the table size selects."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, size, struct, when

from sigmaloom.llm.corpus import size_aware_join
from sigmaloom.llm.exact_duplicates import drop_exact_duplicates
from sigmaloom.llm.key_filter import KeyFilter
from sigmaloom.llm.near_duplicates import drop_near_duplicates
from sigmaloom.llm.repeats import remove_repeated_substrings
from sigmaloom.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests.llm.support import make_documents, make_edge_case_documents, generate_text
from tests.support import override_spark_conf, collect_tuples

# The broadcast limit is too small for a single table row, but fits a key filter of six words.
FILTER_ONLY_SETTINGS = {
    MAX_BROADCAST_BYTES_SETTING: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000)
    non_members_df = spark.range(20_000, 120_000)
    key_filter = KeyFilter.of(keys_df)
    assert (
        key_filter.passed(keys_df).count()
        == key_filter.passed(keys_df.select(col("id").cast("int"))).count()
        == 20_000
    )
    assert (
        100_000 - key_filter.refused(non_members_df).count()
        == key_filter.passed(non_members_df).count()
        < 1000
    )
    assert KeyFilter.of(keys_df.limit(0)).passed(non_members_df).isEmpty()


def test_key_filter_respects_broadcast_limit(spark):
    with override_spark_conf(spark, {MAX_BROADCAST_BYTES_SETTING: "16000"}):
        assert collect_tuples(
            KeyFilter.of(spark.range(32_000)).pages.agg(F.sum(size("_words")))
        ) == [(1000,)]
        assert KeyFilter.of(spark.range(32_001)) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_filtered_join_handles_null_and_duplicate_keys(spark, how):
    join_key = when(
        col("id") % 7 > 0, struct(nullif(col("id") % 200, lit(3)).alias("part"))
    ).alias("key")
    left_df = spark.range(600).select(join_key, "id")
    right_df = spark.range(0, 400, 5).select(join_key, col("id").alias("other"))
    right_df = right_df.union(left_df.where("id = 3"))
    with override_spark_conf(spark, FILTER_ONLY_SETTINGS):
        assert Counter(
            collect_tuples(size_aware_join(left_df, right_df, "key", how))
        ) == Counter(collect_tuples(left_df.join(right_df, "key", how)))


@pytest.mark.parametrize(
    "operator",
    [drop_exact_duplicates, drop_near_duplicates, remove_repeated_substrings],
)
def test_operators_return_same_rows_with_key_filters(spark, operator):
    near_duplicates_df = make_documents(
        spark, [(10, generate_text(10, 300)), (11, generate_text(10, 299))]
    )
    corpus = make_edge_case_documents(spark).unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    expected = Counter(map(repr, collect_tuples(operator(corpus))))
    with override_spark_conf(spark, FILTER_ONLY_SETTINGS):
        assert Counter(map(repr, collect_tuples(operator(corpus)))) == expected
