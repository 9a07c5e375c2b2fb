"""Shared test helpers for building small DataFrames and comparing results."""

import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.sources.export import TABLES, table_path

PAYLOAD_BYTES = 1024


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def list_data_files(directory: str) -> list[Path]:
    """List the Parquet files under a directory. Every write produces new file names."""
    return sorted(Path(directory).rglob("*.parquet"))


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total size of the shuffle files it leaves on disk."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def incompressible_payload(seed_col: str) -> Column:
    """Build a ``PAYLOAD_BYTES``-byte string that varies with ``seed_col`` and resists shuffle compression."""
    return F.concat(
        *(
            F.sha2(F.concat_ws("/", seed_col, F.lit(i)), 512)
            for i in range(PAYLOAD_BYTES // 128)
        )
    )


class Stop(Exception):
    """Simulates a crash of the process running a job."""


def inject_failure(
    target: object, name: str, call_number: int = 1, *, after: bool = False
) -> AbstractContextManager:
    """Patch a function to raise ``Stop`` on call ``call_number``, running that call first if ``after`` is set."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    return mock.patch.object(target, name, wrapper)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing fields with null."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, datetime) and isinstance(right, datetime):
        return left == (right if right.tzinfo else right.replace(tzinfo=UTC))
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order. Also check column names and types if ``expected`` is an Arrow table."""
    actual_rows = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert actual_rows.column_names == expected.column_names
        assert list(map(_type_name, actual_rows.schema.types)) == list(
            map(_type_name, expected.schema.types)
        )
    actual_rows, expected_rows = to_sorted_tuples(actual_rows), to_sorted_tuples(
        expected
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close(left, right)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_timestamp(kind):
        return "timestamp"
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def dense_pagerank(edges: Mapping[tuple, int], damping: float = 0.85) -> dict:
    """Compute PageRank for ``{(source, target): weight}`` by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition_matrix, teleport),
        )
    )


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.array([((targets - point) ** 2).sum(axis=1) for point in points]).reshape(
        len(points), len(targets)
    )


def nearest_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Compute each point's distances to its ``k`` nearest neighbours by brute force."""
    return np.sqrt(np.sort(squared_distances(points, points), axis=1)[:, 1 : k + 1])


def z_scores(points: np.ndarray, train_points: np.ndarray | None = None) -> np.ndarray:
    train_points = points if train_points is None else train_points
    return (points - train_points.mean(axis=0)) / train_points.std(axis=0, ddof=1)


def reference_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score from all pairwise squared Euclidean distances."""
    scores = []
    for label, distances in zip(labels, squared_distances(points, points)):
        in_cluster = labels == label
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        intra_dist = distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        scores.append(
            0
            if in_cluster.sum() == 1
            else (inter_dist - intra_dist) / max(inter_dist, intra_dist)
        )
    return float(np.mean(scores))
