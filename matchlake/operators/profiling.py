"""Exact profiling of every column in a table, in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, NumericType

from matchlake.sources.inline import create_inline_table


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``(column_name, n_rows, n_null, n_distinct, top_count, min_value, max_value)``, even for an empty table.

    ``top_count`` is the row count of the most frequent non-null value. Min and max apply only to numeric columns.
    Strings are compared exactly, numbers by value, and arrays element by element in order.
    """
    cells = (
        F.struct(
            F.lit(index).alias("nth"),
            _to_canonical_string(value, field.dataType).alias("value"),
            (value if isinstance(field.dataType, NumericType) else F.lit(None))
            .cast("double")
            .alias("number"),
        )
        for index, field in enumerate(df.schema)
        for value in [F.struct("*")[field.name]]
    )
    value_counts = (
        df.select(F.inline(F.array(*cells))).groupBy("nth", "value", "number").count()
    )
    is_null = F.col("value").isNull()
    count = F.col("count")
    count_metrics = {
        "n_rows": F.sum(count),
        "n_null": F.sum(F.when(is_null, count)),
        "n_distinct": F.count("value"),
        "top_count": F.max(F.when(~is_null, count)),
    }
    metrics = count_metrics | {
        "min_value": F.min("number"),
        "max_value": F.max("number"),
    }
    profiles = value_counts.groupBy("nth").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    column_names = create_inline_table(
        df.sparkSession, enumerate(df.columns), "nth int, column_name string"
    )
    return (
        column_names.join(profiles, "nth", "left")
        .drop("nth")
        .fillna(0, list(count_metrics))
    )


def _to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert values to strings that are equal if and only if the values are equal."""
    if isinstance(data_type, ArrayType):
        return F.to_json(
            F.transform(
                value,
                lambda element: _to_canonical_string(element, data_type.elementType),
            )
        )
    if isinstance(data_type, DoubleType | FloatType):
        return F.when(value == 0, "0").otherwise(value.cast("string"))
    return value.cast("string")
