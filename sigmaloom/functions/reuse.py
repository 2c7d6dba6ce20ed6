"""Evaluate expensive expressions only once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that downstream filters can reference without re-evaluating them.

    With `withColumns`, Spark would push each filter down and inline the whole expression wherever the
    filter references the column. The generator used here blocks that predicate pushdown.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return (
        df.select("*", inline(array(struct(*aliased_columns))))
        if aliased_columns
        else df
    )
