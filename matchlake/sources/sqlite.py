"""Read SQLite files in parallel without a server or JDBC driver.

Each task opens a file read-only and reads a range of row IDs, so the files must be on a mounted path that
all executors can access.
"""

import json
import math
import os
import sqlite3
import zlib
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from matchlake.storage.scratch import ScratchSpace

SPLIT_BYTES = 64 * 2**20
_MIN_TASK_BYTES = 2**20
_BATCH_ROWS = 20_000
_MIN_ROW_BYTES = 8
_CORES_PER_PROBE = 8
_SQLITE_HEADER = b"SQLite format 3\0"
_NARROW_INTEGERS = {"INT", "MEDIUMINT", "SMALLINT", "TINYINT"}


class _Split(NamedTuple):
    """An input split: the ``nth`` of ``parts`` equal ranges of a table in one file."""

    file: str
    nth: int
    parts: int


def scan_sqlite(
    spark: SparkSession, path: str, table: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a full table from a SQLite file, or from all SQLite files in a directory that contain it.

    Columns keep their declared types and values are not coerced: a type mismatch fails the read.
    """
    cores = spark.sparkContext.defaultParallelism
    n_probes = math.ceil(cores / _CORES_PER_PROBE)
    probes_df = spark.range(n_probes, numPartitions=n_probes)
    probe_files = partial(_probe_files, to_local_path(path), table, n_probes)
    files_df = probes_df.mapInArrow(
        probe_files, "file string, size long, fields string"
    )
    files_df, metrics = ScratchSpace(spark).save_measured(
        files_df,
        n_files=F.count("*"),
        n_bytes=F.sum("size"),
        fields=F.min("fields"),
        other_fields=F.max("fields"),
    )
    if not metrics["n_files"]:
        raise ValueError(f"no SQLite file at {path} has a table {table}")
    if metrics["fields"] != metrics["other_fields"]:
        raise ValueError(
            f"{table} doesn't have the same columns in all the files at {path}"
        )

    schema = StructType.fromJson(json.loads(metrics["fields"]))
    split_bytes = min(split_bytes, max(_MIN_TASK_BYTES, metrics["n_bytes"] // cores))
    n_splits = F.ceil(F.col("size") / split_bytes)
    splits_df = files_df.select(
        "file",
        F.explode(F.sequence(F.lit(0), n_splits - 1)).alias("nth"),
        n_splits.alias("parts"),
    )
    read_splits = partial(_read_splits, table, to_arrow_schema(schema))
    return splits_df.repartition(
        math.ceil(metrics["n_bytes"] / split_bytes)
    ).mapInArrow(read_splits, schema)


def _probe_files(
    root: Path, table: str, n_probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the path, size and table schema of each file that hashes to this probe and contains the table."""
    probe_ids = {probe_id for batch in batches for probe_id in batch["id"].to_pylist()}
    for file in map(Path, os.scandir(root)) if root.is_dir() else [root]:
        if zlib.crc32(os.fsencode(file.name)) % n_probes in probe_ids and (
            file == root or _is_database(file)
        ):
            with closing(_open(str(file))) as connection:
                schema = _read_schema(connection, table)
            if schema.fields:
                yield pa.record_batch(
                    {
                        "file": [str(file)],
                        "size": [file.stat().st_size],
                        "fields": [schema.json()],
                    }
                )


def to_local_path(path: str) -> Path:
    """Convert a plain path or ``file:`` URI to an absolute local path."""
    if "://" in path and not path.startswith("file:"):
        raise ValueError(f"SQLite needs a mounted path, not {path}")
    return Path(path.removeprefix("file://").removeprefix("file:")).absolute()


def _is_database(file: Path) -> bool:
    if not file.is_file() or file.name.startswith((".", "_")):
        return False
    with file.open("rb") as stream:
        return stream.read(len(_SQLITE_HEADER)) == _SQLITE_HEADER


def _open(file: str) -> sqlite3.Connection:
    return sqlite3.connect(f"{Path(file).as_uri()}?mode=ro", uri=True)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_spark_type(declared_type: str) -> DataType:
    """Map a SQLite type to a Spark type by affinity. In SQLite, ``INTEGER`` is 64-bit and dates are stored as text."""
    type_name = declared_type.upper().split("(")[0].strip()
    if type_name in _NARROW_INTEGERS:
        return IntegerType()
    if "INT" in type_name or type_name.startswith("BOOL"):
        return LongType()
    if "BLOB" in type_name:
        return BinaryType()
    if any(
        keyword in type_name
        for keyword in ("REAL", "FLOA", "DOUB", "NUMERIC", "DECIMAL")
    ):
        return DoubleType()
    return StringType()


def _read_schema(connection: sqlite3.Connection, table: str) -> StructType:
    columns = connection.execute(
        "SELECT name, type FROM pragma_table_info(?) ORDER BY cid", [table]
    )
    return StructType(
        [
            StructField(name, _to_spark_type(declared_type))
            for name, declared_type in columns
        ]
    )


def _build_split_clause(
    connection: sqlite3.Connection, table: str, split: _Split
) -> str:
    """Build the SQL clause for a split: a row ID range, or ``LIMIT``/``OFFSET`` if row IDs are missing or sparse."""

    def compute_bounds(offset: int, count: int) -> Iterator[int]:
        return (
            offset + count * index // split.parts
            for index in (split.nth, split.nth + 1)
        )

    table_type, without_row_ids = connection.execute(
        "SELECT type, wr FROM pragma_table_list(?)", [table]
    ).fetchone()
    if table_type == "table" and not without_row_ids:
        # Query min and max separately so that each is a single B-tree lookup instead of a full scan.
        subqueries = (
            f"coalesce((SELECT {agg}(_rowid_) FROM {_quote_identifier(table)}), 0)"
            for agg in ("min", "max")
        )
        min_row_id, max_row_id = connection.execute(
            f"SELECT {', '.join(subqueries)}"
        ).fetchone()
        if max_row_id - min_row_id < os.path.getsize(split.file) // _MIN_ROW_BYTES:
            start, stop = compute_bounds(min_row_id, max_row_id - min_row_id + 1)
            return f"WHERE _rowid_ BETWEEN {start} AND {stop - 1}"
    start, stop = compute_bounds(
        0,
        *connection.execute(
            f"SELECT count(*) FROM {_quote_identifier(table)}"
        ).fetchone(),
    )
    return f"LIMIT {stop - start} OFFSET {start}"


def _read_splits(
    table: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    select_list = ", ".join(map(_quote_identifier, schema.names))
    for split in (_Split(**row) for batch in batches for row in batch.to_pylist()):
        with closing(_open(split.file)) as connection:
            cursor = connection.execute(
                f"SELECT {select_list} FROM {_quote_identifier(table)} {_build_split_clause(connection, table, split)}"
            )
            while rows := cursor.fetchmany(_BATCH_ROWS):
                # Use a safe cast, because building an integer array directly would silently truncate fractions.
                columns = [
                    pa.array(values).cast(field.type)
                    for values, field in zip(zip(*rows), schema)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
