"""Lossless CSV reader that supports headers, quoted line breaks and doubled quotes.

Each file's fields are matched to columns by the names in its own header. Empty and missing fields are null,
extra fields are dropped, and blank lines are skipped. Spark's built-in reader would match by position and convert
a quoted CRLF to LF. Files are not split, so parallelism depends on the number of files.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchlake.operators.relational import with_column_no_pushdown
from matchlake.sources.files import FILES_PER_BATCH, read_files, stream_files

# Exceeding this limit suggests that the files have no headers and their first records are being read as column names.
MAX_COLUMNS = 2000

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
# Candidate types for inference, narrowest first, with the pattern their values must match.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?[\d.]+(?:[eE][+-]?\d+)?",
    "boolean": "(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d(?:[ T]\d.*)?",
}


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory. Without a schema, two extra passes infer the column names and types."""
    if schema is not None:
        return parse_csv_records(read_files(spark, path), schema)
    return _cast_to_inferred_types(
        scan_csv(spark, path, infer_header_schema(spark, path))
    )


def infer_header_schema(spark: SparkSession, path: str) -> StructType:
    """Build an all-string schema from the union of all file headers, ordered by average column position."""
    header = _fields(F.regexp_extract("body", _RECORD_PATTERN, 1))
    columns_df = (
        read_files(spark, path)
        .select(header.alias("header"))
        .select(F.posexplode(_parse_header(F.col("header"))))
    )
    avg_positions = (
        columns_df.groupBy("col").avg("pos").limit(MAX_COLUMNS + 1).collect()
    )
    if len(avg_positions) > MAX_COLUMNS:
        raise ValueError(f"the headers at {path} name more than {MAX_COLUMNS} columns")
    names = [name for name, _ in sorted(avg_positions, key=lambda row: row[::-1])]
    if case_collisions := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ValueError(
            f"the headers at {path} spell {', '.join(case_collisions)} in more than one way"
        )
    return StructType([StructField(name, StringType()) for name in names])


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream CSV files as they arrive in a directory. Streaming equivalent of ``scan_csv``."""
    return parse_csv_records(stream_files(spark, folder, files_per_batch), schema)


def parse_csv_records(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the CSV text in the ``body`` column into one row per record. Supports streaming DataFrames."""
    parsed_df = with_column_no_pushdown(
        files_df, "lines", F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 1)
    )
    parsed_df = with_column_no_pushdown(parsed_df, "header", _fields(F.get("lines", 0)))
    parsed_df = with_column_no_pushdown(
        parsed_df, "names", _parse_header(F.col("header"))
    )
    records_df = parsed_df.select(
        "names", F.posexplode("lines").alias("nth", "line")
    ).filter(F.col("nth") > 0)
    return with_column_no_pushdown(records_df, "fields", _fields(F.col("line"))).select(
        *(
            F.get("fields", F.array_position("names", field.name).cast("int") - 1)
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'), F.when(is_quoted, unescaped).otherwise(field)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record != "", F.transform(raw_fields, unquote))


def _parse_header(header: Column) -> Column:
    """Return the header's column names, appending ``_c<index>`` to empty or duplicate names."""
    return F.transform(
        header,
        lambda name, index: (
            F.when(F.array_position(header, name) == index + 1, name).otherwise(
                F.concat_ws("", name, F.lit("_c"), index)
            )
        ),
    )


def _cast_to_inferred_types(df: DataFrame) -> DataFrame:
    def infer_narrowest_type(column: Column) -> Column:
        type_checks = (
            (
                type_name,
                F.bool_and(
                    column.rlike(rf"\A{pattern}\z")
                    & (column.try_cast(type_name).isNull() == column.isNull())
                ),
            )
            for type_name, pattern in _TYPE_PATTERNS.items()
        )
        return F.coalesce(
            *(F.when(all_match, type_name) for type_name, all_match in type_checks),
            F.lit("string"),
        )

    columns = [F.struct("*")[name] for name in df.columns]
    type_names = df.agg(F.array(*map(infer_narrowest_type, columns))).first()[0]
    return df.select(
        *(
            column.cast(type_name).alias(name)
            for column, type_name, name in zip(columns, type_names, df.columns)
        )
    )
