"""Round-trip tests for the raw source readers and bronze ingestion. The malformed files are synthetic."""

import csv
import io
import json
import sqlite3
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException, PythonException

from matchlake import schemas
from matchlake.plans import bronze, recovery, tables
from matchlake.sources.csv_files import parse_csv_records, scan_csv
from matchlake.sources.inline import create_inline_table
from matchlake.sources.jdbc import scan_jdbc
from matchlake.sources.json_files import parse_json_files, scan_json
from matchlake.sources.sqlite import scan_sqlite
from tests.odd_export import BROKEN_JSON
from tests.raw_sources import write_database, write_files
from tests.support import assert_same_rows, to_sorted_tuples

EDGE_CASE_VALUES = pa.table(
    {
        "id": pa.array([2**63 - 1, -(2**63), None, 0, 0]),
        "stage": pa.array([1, None, -1, 0, 0], pa.int32()),
        "long name": ["", None, "Ávila ⚽", " 007 ", " 007 "],
    }
)
HEADER = "link,title,content,author,source,publish-time"
PRESS_CSV = f'{HEADER}\na,"One, two","He said ""no""\nand left\\",,Uno,2020-01-01\n\nb,Short\nc,Long,x,y,z,t,surplus\n'
PRESS_RECORDS = [
    ("a", "One, two", 'He said "no"\nand left\\', None, "Uno", "2020-01-01"),
    ("b", "Short", None, None, None, None),
    ("c", "Long", "x", "y", "z", "t"),
]


def run_script(db_path, script):
    with closing(sqlite3.connect(db_path)) as connection:
        connection.executescript(script)
    return str(db_path)


@pytest.mark.parametrize("split_bytes", [2**20, 1000])
def test_sqlite_scan_preserves_values_and_types(spark, tmp_path, split_bytes):
    db_path = write_database(tmp_path / "odd name #1.db", {"Match": EDGE_CASE_VALUES})
    assert_same_rows(
        scan_sqlite(spark, db_path, "Match", split_bytes=split_bytes), EDGE_CASE_VALUES
    )


def test_sqlite_scan_reads_table_sharded_across_files(spark, tmp_path):
    write_database(tmp_path / "a.db", {"Match": EDGE_CASE_VALUES[:2]})
    write_database(
        tmp_path / "b.db", {"Match": EDGE_CASE_VALUES[2:], "Team": EDGE_CASE_VALUES[:0]}
    )
    write_files(tmp_path, {"notes.txt": "no database"})
    assert_same_rows(scan_sqlite(spark, str(tmp_path), "Match"), EDGE_CASE_VALUES)
    assert_same_rows(scan_sqlite(spark, str(tmp_path), "Team"), EDGE_CASE_VALUES[:0])
    with pytest.raises(ValueError, match="has a table League"):
        scan_sqlite(spark, str(tmp_path), "League")


@pytest.mark.parametrize("name", ["sparse", "keyed", "seen"])
def test_sqlite_scan_reads_each_row_once_for_all_table_types(spark, tmp_path, name):
    db_path = run_script(
        tmp_path / "kinds.db",
        f"""
        CREATE TABLE sparse (id INTEGER PRIMARY KEY); INSERT INTO sparse VALUES (-5), (1), ({2**63 - 1});
        CREATE TABLE keyed (id INTEGER PRIMARY KEY) WITHOUT ROWID; INSERT INTO keyed SELECT * FROM sparse;
        CREATE VIEW seen AS SELECT * FROM sparse;
    """,
    )
    assert_same_rows(
        scan_sqlite(spark, db_path, name, split_bytes=4000), [(-5,), (1,), (2**63 - 1,)]
    )


def test_sqlite_scan_raises_on_type_mismatch(spark, tmp_path):
    db_path = run_script(
        tmp_path / "bad.db",
        "CREATE TABLE Match (goals INT); INSERT INTO Match VALUES (1), (1.5);",
    )
    with pytest.raises(PythonException, match="truncated"):
        scan_sqlite(spark, db_path, "Match").collect()


def test_partitioned_jdbc_scan_returns_all_rows(spark, lake):
    url = "jdbc:derby:memory:results;create=true"
    rows = [(None, "a"), (1, None), (1, "b"), (50, "Ávila"), (99, "")]
    teams_df = create_inline_table(spark, rows, "ID bigint, NAME string").coalesce(1)
    teams_df.write.jdbc(url, "Team")
    partitioned_df = scan_jdbc(spark, url, "Team", split_column="id", partitions=3)
    assert partitioned_df.rdd.getNumPartitions() == 3
    assert_same_rows(partitioned_df, rows)
    assert_same_rows(scan_jdbc(spark, url, "Team"), rows)
    assert bronze.database_steps(lake, url)[tables.BRONZE_TEAMS]() == len(rows)


def test_jdbc_partitions_stay_balanced_with_outlier_ids(spark):
    url = "jdbc:derby:memory:outliers;create=true"
    ids = [-(2**63), *range(-99, 200), *range(10**12, 10**12 + 99), 2**63 - 1]
    results_df = create_inline_table(
        spark, ([row_id] for row_id in ids), "ID bigint"
    ).coalesce(1)
    results_df.write.jdbc(url, "Results")
    partitioned_df = scan_jdbc(spark, url, "Results", split_column="id", partitions=4)
    partition_sizes = [
        row["count"]
        for row in partitioned_df.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert partition_sizes == pytest.approx([100] * 4, abs=25)
    assert_same_rows(partitioned_df, results_df)
    results_df.limit(0).write.jdbc(url, "Unplayed")
    assert scan_jdbc(spark, url, "Unplayed", split_column="id").count() == 0


def test_json_file_must_be_a_single_complete_array_of_objects(spark):
    expected = dict.fromkeys(BROKEN_JSON, "malformed") | {
        "": "blank",
        " \n\t": "blank",
        "[]": "empty",
        "[ ]\n": "empty",
        ' [{},\n {"id": 1}] ': "ok",
    }
    files_df = create_inline_table(spark, ([body] for body in expected), "body string")
    assert (
        dict(to_sorted_tuples(parse_json_files(files_df).select("body", "status")))
        == expected
    )


def test_json_schemas_are_merged_across_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.json": '[{"n": 1, "team": {"name": "\\u00c1vila"}}]',
            "b.json": '[\n  {"n": 2.5, "team": {"id": 7}, "tags": ["x"]}\n]',
            "c.json": '[{"only_in_a_bad_file": 1}',
        },
    )
    assert_same_rows(
        scan_json(spark, folder, mode="skip").select(
            "file_name", "n", "tags", "team.*"
        ),
        [("a.json", 1.0, None, None, "Ávila"), ("b.json", 2.5, ["x"], 7, None)],
    )
    assert scan_json(spark, folder, mode="skip").columns == [
        "file_name",
        "n",
        "tags",
        "team",
    ]
    assert scan_json(spark, f"{folder}/a.json").count() == 1


def test_json_scan_accepts_single_object_with_missing_fields(spark, tmp_path):
    folder = write_files(
        tmp_path, {"lone.json": '\n{"id": "a",\n "new": 1}', "blank.json": " "}
    )
    scanned_df = scan_json(spark, folder, schemas.RAW_EVENT, merge_schema=True)
    assert_same_rows(
        scanned_df.select("id", "new", "duration", "related_events"),
        [("a", 1, None, None)],
    )


@pytest.mark.parametrize(
    "body",
    ['[{"id": "cut', '{"id": "a"}, {"id": "b"}', '[{"id":"a"}],"more":[{"id":"b"}]'],
)
def test_json_scan_raises_on_malformed_document(spark, tmp_path, body):
    with pytest.raises(PySparkException, match="bad.json is no JSON document"):
        scan_json(
            spark, write_files(tmp_path, {"bad.json": body}), schemas.RAW_EVENT
        ).count()


def test_complete_records_are_recovered_from_quarantine(lake, tmp_path):
    bodies = {
        "1.json": '[{"id": "\\u00e9]}", "type": {"name": "Pass"}, "tracking": {"x": 1}} ,\n{"type": {"id": 1}, ',
        "2.json": '{"id": 7, "type": "Pass", "index": 3}\n{"id": "d", "index": 1.5}\n',
        "3.json": "<html>{}</html>",
        "4.json": '[{"id": "e"} {"id": "f"}]',
        "5.json": '{"id": "g"}{"id": NaN}',
        "6.json": '[{"id": "good"}]',
    }
    bronze.land_event_files(lake, write_files(tmp_path / "events", bodies))
    bronze.land_match_files(
        lake,
        write_files(
            tmp_path / "matches", {"m.json": '{"match_id": 9, "last_updated": "t"}'}
        ),
    )
    for _ in range(2):
        report_df = recovery.recover_quarantine(lake)
    assert_same_rows(
        recovery.recovered_records(lake),
        [
            ("events", "1.json", 1, 1, "é]}", "Pass", None),
            ("events", "2.json", 1, 2, None, None, None),
            ("events", "2.json", 2, 2, "d", None, None),
            ("events", "4.json", 1, 4, "e", None, None),
            ("events", "5.json", 1, 5, "g", None, None),
            ("matches", "m.json", 1, 9, None, None, "t"),
        ],
    )
    assert_same_rows(
        report_df.drop("folder"),
        [
            ("1.json", 1, "part"),
            ("2.json", 2, "whole"),
            ("3.json", 0, "nothing"),
            ("4.json", 1, "part"),
            ("5.json", 1, "part"),
            ("m.json", 1, "whole"),
        ],
    )
    extra_fields_df = (
        lake.read(tables.RECOVERED_EVENTS).select("tracking.x", "index").dropna("all")
    )
    assert_same_rows(extra_fields_df, [(1, None), (None, 3)])
    assert (
        dict(to_sorted_tuples(lake.read(tables.BAD_EVENT_FILES).drop("status"))).items()
        < bodies.items()
    )


def test_bronze_keeps_undeclared_fields_and_quarantines_bad_files(lake, tmp_path):
    events = [{"id": "a", "tracking": {"speed": 3}}, {"id": "a", "ID": "other"}]
    folder = write_files(
        tmp_path / "events",
        {
            "17 ñ+%20.json": json.dumps(events, indent=2),
            "18.json": '[{"id": "cut',
            "19 +.json": "",
            "20.json": "[]",
        },
    )
    assert bronze.land_event_files(lake, folder) == 2
    assert_same_rows(
        lake.read(tables.BRONZE_EVENTS).select(
            "file_name", "match_id", "id", "ID_", "tracking.speed", "duration"
        ),
        [
            ("17 ñ+%20.json", 17, "a", None, 3, None),
            ("17 ñ+%20.json", 17, "a", "other", None, None),
        ],
    )
    quarantined = [("18.json", "malformed", '[{"id": "cut'), ("19 +.json", "blank", "")]
    assert_same_rows(lake.read(tables.BAD_EVENT_FILES), quarantined)


def test_empty_folders_produce_empty_tables(lake, tmp_path):
    folder = write_files(tmp_path / "nothing", {})
    loaders = (bronze.land_event_files, bronze.land_match_files, bronze.land_news_files)
    assert [load(lake, folder) for load in loaders] == [0, 0, 0]
    assert lake.read(tables.BRONZE_NEWS).schema == schemas.RAW_ARTICLE


def test_csv_files_and_body_column_parse_identically(spark, lake, tmp_path):
    bronze.land_news_files(
        lake,
        write_files(
            tmp_path / "news", {"a (1), b.csv": PRESS_CSV, "c.csv": f"{HEADER}\r\n"}
        ),
    )
    assert lake.read(tables.BRONZE_NEWS).columns == HEADER.split(",")
    assert_same_rows(lake.read(tables.BRONZE_NEWS), PRESS_RECORDS)
    bodies_df = create_inline_table(spark, [[PRESS_CSV], [HEADER]], "body string")
    assert_same_rows(parse_csv_records(bodies_df, schemas.RAW_ARTICLE), PRESS_RECORDS)


def test_csv_ingestion_matches_dict_reader_with_varying_headers(lake, tmp_path):
    bodies = {
        "a.csv": f'{HEADER}\r\na,"one\r\ntwo\rthree\n"," ""x"" ",5" nail,"",t\r\n',
        "b.csv": '"title",link,lang\n"Título\r\n😀",b,es',
    }
    bronze.land_news_files(
        lake,
        write_files(
            tmp_path / "news", bodies | {"c.csv": "\ufefflink\nc\n", "d.csv": "\n"}
        ),
    )
    bronze_df = lake.read(tables.BRONZE_NEWS)
    records = [
        row
        for body in [*bodies.values(), "link\nc"]
        for row in csv.DictReader(io.StringIO(body, newline=""))
    ]
    assert set(bronze_df.columns) == {*HEADER.split(","), "lang"}
    assert_same_rows(
        bronze_df,
        [
            [record.get(name) or None for name in bronze_df.columns]
            for record in records
        ],
    )


def test_csv_types_can_be_inferred(spark, tmp_path):
    scanned_df = scan_csv(
        spark, write_files(tmp_path, {"a.csv": 'goals,note\n3,"two\nlines"\n'})
    )
    assert (scanned_df.dtypes, to_sorted_tuples(scanned_df)) == (
        [("goals", "int"), ("note", "string")],
        [(3, "two\nlines")],
    )
