"""Recover the complete objects at the start of a corrupt JSON file. Spark's parsers don't report where they stopped."""

import json
import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

_WHITESPACE_PATTERN = "[ \t\r\n]*+"
_OPENING = re.compile(rf"{_WHITESPACE_PATTERN}(\[?){_WHITESPACE_PATTERN}")
_GAP = re.compile(_WHITESPACE_PATTERN)
_COMMA = re.compile(f"{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}")
_PYTHON_TYPES = {
    StringType: (str,),
    LongType: (int,),
    DoubleType: (int, float),
    BooleanType: (bool,),
}


def salvage_records(body: Column, schema: StructType) -> Column:
    """Parse a JSON array or concatenated objects up to the first error, returning ``(records, is_whole)``.

    Each record is a JSON string in which declared fields of the wrong type are null. ``is_whole`` is true if only
    whitespace was left unparsed.
    """
    result_type = pa.struct({"records": pa.list_(pa.string()), "is_whole": pa.bool_()})

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_leading_objects(file_body.as_py() or "", schema)
                for file_body in bodies
            ],
            result_type,
        )

    return F.arrow_udf(
        parse_batch, "struct<records: array<string>, is_whole: boolean>"
    )(F.make_valid_utf8(body))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_finite_float(number: str) -> float | None:
    return value if math.isfinite(value := float(number)) else None


def _parse_leading_objects(body: str, schema: StructType) -> tuple[list[str], bool]:
    decoder = json.JSONDecoder(
        parse_constant=_reject_constant, parse_float=_parse_finite_float
    )
    records = []
    separator = _OPENING.match(body)
    in_array = bool(separator[1])
    offset = separator.end()
    while separator and body.startswith("{", offset := separator.end()):
        try:
            record, offset = decoder.raw_decode(body, offset)
            records.append(json.dumps(_conform_to_type(record, schema)))
        except (ValueError, RecursionError):
            break
        separator = (_COMMA if in_array else _GAP).match(body, offset)
    return records, body[offset:].strip(" \t\r\n") == ("]" if in_array else "")


def _conform_to_type(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return value | {
            name: _conform_to_type(value[name], data_type[name].dataType)
            for name in data_type.names
            if name in value
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_conform_to_type(element, data_type.elementType) for element in value]
    if (
        isinstance(data_type, LongType)
        and type(value) is int
        and not -(2**63) <= value < 2**63
    ):
        return None
    return value if type(value) in _PYTHON_TYPES.get(type(data_type), ()) else None
