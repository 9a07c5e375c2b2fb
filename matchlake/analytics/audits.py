"""Data quality audits on raw data: dropped rows, duplicates, unmatched lookup keys and schema drift in the feed."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from matchlake.defaults import TOPICS
from matchlake.functions.dates import parse_date
from matchlake.functions.text import has_any_phrase
from matchlake.operators.relational import (
    Lookup,
    with_column_no_pushdown,
    null_safe_join,
    drop_null_rows,
)
from matchlake.sources.json_files import parse_json_files
from matchlake.sources.json_shapes import iter_field_paths, parse_shape
from matchlake.storage.scratch import materialize


def json_file_audit(files_by_folder: Mapping[str, DataFrame]) -> DataFrame:
    """Return each file's status, record count and size, given a ``(file_name, body)`` DataFrame per folder."""
    audits = (
        parse_json_files(files).select(
            F.lit(folder).alias("folder"),
            "file_name",
            "status",
            F.coalesce(F.array_size("records"), F.lit(0))
            .cast("bigint")
            .alias("n_records"),
            F.octet_length("body").cast("bigint").alias("n_bytes"),
        )
        for folder, files in files_by_folder.items()
    )
    return reduce(DataFrame.union, audits)


def _to_field_path_array(shapes: pa.Array) -> pa.Array:
    field_paths = [
        sorted(set(iter_field_paths(parse_shape(shape))))
        for shape in shapes.to_pylist()
    ]
    return pa.array(
        field_paths,
        pa.list_(pa.struct({"path": pa.string(), "json_type": pa.string()})),
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Count the records and files containing each field path and JSON type, across valid files.

    Records are grouped by schema first, so only the few distinct schemas need to be parsed.
    """
    records = parse_json_files(files, VariantType()).select(
        "file_name", F.explode_outer("records").alias("record")
    )
    record_schema = F.schema_of_variant("record").alias("shape")
    schema_counts = materialize(
        drop_null_rows(records, "record").groupBy("file_name", record_schema).count()
    )
    field_paths_udf = F.arrow_udf(
        _to_field_path_array, "array<struct<path: string, json_type: string>>"
    )
    paths = (
        schema_counts.select("shape")
        .distinct()
        .select("shape", F.inline_outer(field_paths_udf("shape")))
    )
    return (
        null_safe_join(schema_counts, drop_null_rows(paths, "path"), ["shape"])
        .groupBy("path", "json_type")
        .agg(
            F.sum("count").alias("n_events"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def silver_drop_audit(
    results: DataFrame,
    events: DataFrame,
    news: DataFrame,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Count each table's raw rows by their first drop reason, or as ``kept`` if they reach silver."""

    def is_null(column: str) -> Column:
        return F.col(column).isNull()

    def count_by_reason(table_name: str, df: DataFrame, reason: Column) -> DataFrame:
        counts = df.groupBy(reason.otherwise("kept").alias("reason")).agg(
            F.count("*").alias("n_rows")
        )
        return counts.select(F.lit(table_name).alias("table_name"), "reason", "n_rows")

    result_reason = (
        F.when(is_null("home_team_goal") | is_null("away_team_goal"), "no_score")
        .when(is_null("date"), "no_date")
        .when(parse_date(F.col("date")).isNull(), "bad_date")
    )
    news_reason = (
        F.when(is_null("text"), "no_content")
        .when(is_null("title"), "no_title")
        .when(~has_any_phrase(F.col("text"), topics), "off_topic")
    )
    return (
        count_by_reason("partidos", results, result_reason)
        .union(
            count_by_reason("events", events, F.when(is_null("type.name"), "no_type"))
        )
        .union(
            count_by_reason(
                "noticias",
                with_column_no_pushdown(news, "text", F.lower("content")),
                news_reason,
            )
        )
    )


def lookup_key_audit(facts: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Find join keys that don't match exactly one lookup row, which would leave fact rows unmatched or duplicated."""
    key_structs = (
        F.struct(F.lit(name).alias("lookup"), F.col(lookup.key).alias("key_value"))
        for name, lookup in lookups.items()
    )
    fact_counts = (
        facts.select(F.inline(F.array(*key_structs)))
        .groupBy("lookup", "key_value")
        .agg(F.count("*").alias("n_matches"))
    )
    lookup_keys = (
        lookup.table.select(
            F.lit(name).alias("lookup"), F.col(lookup.table_key).alias("key_value")
        )
        for name, lookup in lookups.items()
    )
    lookup_counts = (
        reduce(DataFrame.union, lookup_keys)
        .groupBy("lookup", "key_value")
        .agg(F.count("*").alias("n_lookup_rows"))
    )
    key_counts = fact_counts.join(
        lookup_counts, ["lookup", "key_value"], "left"
    ).fillna({"n_lookup_rows": 0})
    problem = (
        F.when(F.col("key_value").isNull(), "null_key")
        .when(F.col("n_lookup_rows") == 0, "missing")
        .otherwise("repeated")
    )
    return key_counts.filter(F.col("n_lookup_rows") != 1).select(
        "lookup", "key_value", problem.alias("problem"), "n_matches", "n_lookup_rows"
    )


def duplicate_result_audit(results: DataFrame) -> DataFrame:
    """Find duplicate fixtures in the valid results, which downstream statistics would double-count.

    A fixture is keyed by date, home team and away team. Entries whose scores agree are safe to deduplicate.
    """
    fixture_key = ("date", "home_team_api_id", "away_team_api_id")
    home_agrees, away_agrees = (
        F.min(goals) == F.max(goals) for goals in ("home_team_goal", "away_team_goal")
    )
    fixtures = (
        drop_null_rows(results, *fixture_key)
        .groupBy(*fixture_key)
        .agg(
            F.count("*").alias("n_entries"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            (home_agrees & away_agrees).alias("scores_agree"),
        )
    )
    return fixtures.filter(F.col("n_entries") > 1).withColumnRenamed(
        "date", "match_day"
    )


def event_sequence_audit(raw_events: DataFrame) -> DataFrame:
    """Check each match's event log for completeness, to identify matches to re-fetch from the feed.

    Alongside the distinct event count, ``n_redelivered`` counts duplicate rows, ``n_unnumbered`` events with a null
    index, ``n_clashing`` events that reuse another's index, and ``n_missing`` unused indexes between the min and max.
    """
    event_counts = raw_events.groupBy("match_id", "index", "id").agg(
        F.count("*").alias("rows")
    )
    index_counts = event_counts.groupBy("match_id", "index").agg(
        F.count("*").alias("events"), F.sum("rows").alias("rows")
    )
    n_unnumbered = F.sum(F.when(F.col("index").isNull(), F.col("events")).otherwise(0))
    return index_counts.groupBy("match_id").agg(
        F.sum("events").alias("n_events"),
        (F.sum("rows") - F.sum("events")).alias("n_redelivered"),
        n_unnumbered.alias("n_unnumbered"),
        (F.sum("events") - n_unnumbered - F.count("index")).alias("n_clashing"),
        F.coalesce(
            F.max("index") - F.min("index") + 1 - F.count("index"), F.lit(0)
        ).alias("n_missing"),
    )
