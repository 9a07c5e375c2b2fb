"""All-or-nothing reader for files that each contain one JSON array of objects.

Spark's multi-line reader silently returns the first object of a JSON Lines file, or the readable part of a
corrupt file. This reader assigns each file a status so that bad files can be quarantined:

* ``ok``: a single array of one or more objects whose declared fields match their types
* ``empty``: an empty array
* ``blank``: whitespace only
* ``malformed``: anything else
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from matchlake.operators.relational import with_column_no_pushdown
from matchlake.sources.files import read_files
from matchlake.sources.json_shapes import (
    parse_shape,
    resolve_case_collisions,
    widen_type,
)

BAD_STATUSES = ("blank", "malformed")
ANY_OBJECT_SCHEMA = StructType([StructField("__unused__", StringType())])

# The parser stops after the first value and ignores the rest. Wrapping the body in an envelope that ends with a
# sentinel field forces it to parse the whole body. Trailing text that happens to parse as extra envelope fields
# is detected by counting the keys.
_RECORDS = "__file_records__"
_END = "__file_end__"
_ERROR = "__file_error__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def parse_json_files(
    files_df: DataFrame, record_type: DataType = ANY_OBJECT_SCHEMA
) -> DataFrame:
    """Add each file's ``status`` and its ``records``, which are null unless the status is ``ok``."""
    envelope_schema = (
        StructType()
        .add(_RECORDS, ArrayType(record_type))
        .add(_END, BooleanType())
        .add(_ERROR, StringType())
    )
    envelope = F.concat(F.lit(f'{{"{_RECORDS}":'), "body", F.lit(f',"{_END}":true}}'))
    parsed = F.col("_parsed")
    records = parsed[_RECORDS]
    object_type = (
        ANY_OBJECT_SCHEMA if isinstance(record_type, VariantType) else record_type
    )
    all_objects = F.forall(
        records, lambda element: element.try_cast(object_type).isNotNull()
    )
    is_valid = (
        parsed[_END]
        & parsed[_ERROR].isNull()
        & all_objects
        & (F.size(F.json_object_keys(envelope)) == 2)
    )
    status = (
        F.when(is_valid, F.when(F.size(records) > 0, "ok").otherwise("empty"))
        .when(F.col("body").rlike(r"\A\s*+\z"), "blank")
        .otherwise("malformed")
    )
    parsed_df = with_column_no_pushdown(
        with_column_no_pushdown(
            files_df,
            "_parsed",
            F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
        ),
        "status",
        status,
    )
    return parsed_df.withColumn(
        "records", F.when(F.col("status") == "ok", records)
    ).drop("_parsed")


def explode_json_records(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record in the valid files, with ``passthrough_cols`` followed by the record's fields."""
    records_type = resolve_case_collisions(
        parsed_df.schema["records"].dataType, taken=passthrough_cols
    )
    return parsed_df.select(
        *passthrough_cols,
        F.inline(F.coalesce(F.col("records").cast(records_type), F.array())),
    )


def select_bad_files(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``(file_name, status, body)`` and ``passthrough_cols`` for the files to quarantine."""
    return parsed_df.filter(F.col("status").isin(*BAD_STATUSES)).select(
        "file_name", "status", "body", *passthrough_cols
    )


def merged_shape_agg() -> Column:
    """Return an aggregate over parsed files that describes all fields in valid files, for ``build_merged_schema``."""
    return F.schema_of_variant_agg(
        F.when(F.col("status") == "ok", F.try_parse_json("body"))
    )


def build_merged_schema(
    shape_ddl: str, declared_schema: StructType | None = None
) -> StructType:
    """Build a schema of all declared fields, even those absent from the data, followed by any new inferred fields."""
    shape = parse_shape(shape_ddl)
    return widen_type(
        declared_schema or StructType(), shape[0] if isinstance(shape, list) else None
    )


def scan_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    merge_schema: bool = False,
    mode: Literal["fail", "skip"] = "fail",
) -> DataFrame:
    """Read records from the JSON file or directory at ``path``, each with its source ``file_name``.

    A document is an array of objects or a single object; a blank file yields no records. Any other file fails the
    read, or is skipped entirely with ``mode="skip"``. Without a schema or with ``merge_schema``, an initial pass
    merges the fields of all files into the schema. Fields missing from a file are null.
    """
    if mode not in ("fail", "skip"):
        raise ValueError(f"mode must be 'fail' or 'skip', not {mode!r}")
    body = F.col("body")
    is_single_object = F.col("is_lone")
    files_df = read_files(spark, path).withColumn("is_lone", body.rlike(r"\A\s*+\{"))
    files_df = files_df.withColumn(
        "body",
        F.when(is_single_object, F.concat(F.lit("["), body, F.lit("]"))).otherwise(
            body
        ),
    )
    is_malformed = (F.col("status") == "malformed") | is_single_object & (
        F.size("records") > 1
    )
    on_malformed = (
        F.raise_error(F.concat("file_name", F.lit(" is no JSON document")))
        if mode == "fail"
        else F.lit(False)
    )

    def parse_documents(record_schema: StructType) -> DataFrame:
        return parse_json_files(files_df, record_schema).filter(
            F.when(is_malformed, on_malformed).otherwise(True)
        )

    if schema is None or merge_schema:
        schema = build_merged_schema(
            parse_documents(schema or ANY_OBJECT_SCHEMA)
            .agg(merged_shape_agg())
            .first()[0],
            schema,
        )
    return explode_json_records(parse_documents(schema), "file_name")
