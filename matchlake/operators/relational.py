"""Reusable row-level, join and aggregation helpers, parameterised by column name."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN values."""
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def flatten_structs(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Extract nested fields into columns, given as ``{column: "struct.field"}``. A null struct yields null."""
    return df.withColumns({name: F.col(path) for name, path in paths.items()})


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and block predicate pushdown on it, for expensive expressions used in filters.

    The optimiser inlines a column's expression into every predicate that uses it. It can't inline through a
    generator, so a single-element ``explode`` ensures the expression is evaluated once per row.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``, treating nulls as equal like ``groupBy`` does. Keeps the key columns from ``left``.

    Also use this to join rows to their group's aggregates. AQE splits a skewed key only if both sides come
    directly from a shuffle, and the null-safe join key forces a shuffle on the aggregated side.
    """
    right_keys = {column: f"_right_{column}" for column in key}
    conditions = [
        F.col(column).eqNullSafe(F.col(right_key))
        for column, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class Lookup(NamedTuple):
    """A dimension table joined on the fact column ``key`` to add ``labels`` (``{output name: dimension column}``)."""

    key: str
    table: DataFrame
    table_key: str
    labels: Mapping[str, str]


def lookup_join(fact: DataFrame, lookup: Lookup) -> DataFrame:
    """Left-join a dimension's labels, with the join key first. Unmatched keys get nulls; duplicate keys fan out.

    There is no broadcast hint because dimensions grow with the data, so Spark picks the join strategy by size.
    """
    labels = (F.col(column).alias(name) for name, column in lookup.labels.items())
    return fact.join(
        lookup.table.select(F.col(lookup.table_key).alias(lookup.key), *labels),
        lookup.key,
        "left",
    )


def star_join(fact: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join the fact table to each dimension in order."""
    return reduce(lookup_join, lookups, fact)


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the record with the highest version for each key. Null versions are treated as oldest.

    Uses an aggregation instead of a window, so a key with many versions is reduced before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias("_newest")
    )
    return latest.select(*key, "_newest.*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    *,
    share_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank as ``place``. With ``share_ties``, tied rows share a rank.

    Spark recognises this pattern and applies the group limit within each task before the shuffle.
    """
    rank = (F.rank() if share_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def share_of_group(count_col: str, *keys: str) -> Column:
    """Return ``count_col`` as a fraction of its group total. For aggregated data with few categories per group."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, n_rows)`` for each table, computed in one job."""
    counts = (
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)


def distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Collect a categorical column's sorted, distinct non-null values. Raises if there are more than ``limit``."""
    rows = (
        drop_null_rows(df, column)
        .select(column)
        .distinct()
        .orderBy(column)
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} distinct values, too many for a category"
        )
    return [row[0] for row in rows]
