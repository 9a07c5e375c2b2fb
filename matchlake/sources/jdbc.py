"""Read database tables over JDBC."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

_RANGES_PER_PARTITION = 4
_MIN_BINS = 8


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    split_column: str | None = None,
    partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full table, preserving the database's column types.

    Given an integer ``split_column``, the read is range-partitioned across up to ``partitions`` tasks. Partitions
    have similar row counts even if the values are skewed, though rows with the same value stay together. Rows with
    a null value are included. Without a split column, a single task reads everything, which only suits small tables.
    ``options`` are passed to Spark, e.g. for credentials or the JDBC driver class.
    """
    properties = {"fetchsize": "10000", **(options or {})}

    def read_jdbc(source: str, predicates: list[str] | None = None) -> DataFrame:
        return spark.read.jdbc(
            url, source, predicates=predicates, properties=properties
        )

    partitions = partitions or spark.sparkContext.defaultParallelism
    bounds = (
        _compute_partition_bounds(read_jdbc, table, split_column, partitions)
        if split_column
        else []
    )
    if not bounds:
        return read_jdbc(table)
    return read_jdbc(
        table,
        [
            f"{split_column} < {bounds[0]} OR {split_column} IS NULL",
            *(
                f"{split_column} >= {lower} AND {split_column} < {upper}"
                for lower, upper in pairwise(bounds)
            ),
            f"{split_column} >= {bounds[-1]}",
        ],
    )


def _compute_partition_bounds(
    read_jdbc: Callable[[str], DataFrame], table: str, column: str, partitions: int
) -> list[int]:
    """Return the lower bound of each partition after the first, using a recursively refined database-side histogram."""
    aggregates = (
        f"MIN({column}) AS lowest, MAX({column}) AS highest, COUNT({column}) AS n_rows"
    )
    *value_range, total_rows = (
        int(value or 0)
        for value in read_jdbc(f"(SELECT {aggregates} FROM {table}) extent").first()
    )
    max_bin_rows = max(total_rows // (partitions * _RANGES_PER_PARTITION), 1)

    def split_range(lower: int, upper: int, n_rows: int) -> Iterator[tuple[int, int]]:
        if n_rows <= max_bin_rows or lower == upper:
            yield lower, n_rows
            return
        # Compute offsets from the midpoint, since offsets from either bound could overflow the column's type.
        midpoint = (lower + upper + 1) // 2
        bin_width = (upper - lower) // max(3 * n_rows // max_bin_rows, _MIN_BINS) + 1
        bin_query = f"""SELECT {column}, FLOOR(({column} - ({midpoint})) / {bin_width}) AS nth_bin FROM {table}
            WHERE {column} BETWEEN {lower} AND {upper}"""
        for bin_stats in sorted(
            read_jdbc(
                f"(SELECT {aggregates} FROM ({bin_query}) binned GROUP BY nth_bin) bins"
            ).collect()
        ):
            yield from split_range(*map(int, bin_stats))

    lower_bounds, cumulative_rows = {}, 0
    for lower, n_rows in split_range(*value_range, total_rows):
        lower_bounds.setdefault(
            cumulative_rows * partitions // max(total_rows, 1), lower
        )
        cumulative_rows += n_rows
    return list(lower_bounds.values())[1:]
