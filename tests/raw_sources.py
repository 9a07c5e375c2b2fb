"""Helpers for writing test input in the raw source formats: SQLite databases and landing directories."""

import sqlite3
from collections.abc import Mapping
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.plans.bronze import RawSources
from matchlake.sources.export import table_path

_SQLITE_TYPES = {pa.int64(): "INTEGER", pa.int32(): "INT", pa.string(): "TEXT"}
_SQLITE_TO_EXPORT_TABLE = {
    "Match": "league_matches",
    "Team": "teams",
    "League": "leagues",
    "Country": "countries",
}


def write_database(path: Path, tables: Mapping[str, pa.Table]) -> str:
    with closing(sqlite3.connect(path)) as conn, conn:
        for name, table in tables.items():
            columns = ", ".join(
                f'"{field.name}" {_SQLITE_TYPES[field.type]}' for field in table.schema
            )
            conn.execute(f'CREATE TABLE "{name}" ({columns})')
            placeholders = ", ".join("?" * table.num_columns)
            conn.executemany(
                f'INSERT INTO "{name}" VALUES ({placeholders})',
                zip(*table.to_pydict().values()),
            )
    return str(path)


def write_files(output_dir: Path, bodies: Mapping[str, str]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, body in bodies.items():
        (output_dir / name).write_bytes(body.encode())
    return str(output_dir)


def read_file_bodies(export_dir: str, table_name: str) -> dict[str, str]:
    """Return the bodies in an exported file table, keyed by file names prefixed with the match id."""
    rows = pq.read_table(table_path(export_dir, table_name)).to_pylist()
    return {f"{row.get('match_id', 0)}-{i}": row["body"] for i, row in enumerate(rows)}


def build_raw_sources(export_dir: str, output_dir: Path) -> RawSources:
    tables = {
        table: pq.read_table(table_path(export_dir, name))
        for table, name in _SQLITE_TO_EXPORT_TABLE.items()
    }
    file_tables = ("match_files", "event_files", "news_files")
    source_dirs = (
        write_files(output_dir / name, read_file_bodies(export_dir, name))
        for name in file_tables
    )
    return RawSources(
        write_database(output_dir / "results.sqlite", tables), *source_dirs
    )
