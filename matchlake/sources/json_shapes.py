"""Derive the shape of JSON values from the DDL string returned by ``schema_of_variant``.

A shape is a dict for an object, a one-element list for an array, and a type name otherwise.
"""

import re
from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

Shape = dict | list | str

_TOKEN_PATTERN = re.compile(r"`(?:[^`]|``)*`|\w+(?:\(\d+,\d+\))?|>")
_SPARK_TYPES = {
    "BIGINT": LongType(),
    "DECIMAL": DoubleType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
}
_JSON_TYPES = {
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "STRING": "string",
}


def parse_shape(shape_ddl: str) -> Shape:
    """Parse a DDL string into a shape, e.g. ``OBJECT<a: ARRAY<BIGINT>>`` into ``{"a": ["BIGINT"]}``."""
    tokens = iter(_TOKEN_PATTERN.findall(shape_ddl))

    def parse_type() -> Shape:
        type_name = next(tokens).split("(")[0]
        if type_name == "OBJECT":
            return {
                _unquote_identifier(name): parse_type()
                for name in iter(lambda: next(tokens), ">")
            }
        if type_name == "ARRAY":
            element, _closing = parse_type(), next(tokens)
            return [element]
        return type_name

    return parse_type()


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def iter_field_paths(shape: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    """Yield the dotted path and JSON type of each non-null field, recursing into objects but not arrays."""
    for name, field_shape in shape.items():
        if isinstance(field_shape, dict):
            yield prefix + name, "object"
            yield from iter_field_paths(field_shape, f"{prefix}{name}.")
        elif isinstance(field_shape, list):
            yield prefix + name, "array"
        elif field_shape in _JSON_TYPES:
            yield prefix + name, _JSON_TYPES[field_shape]


def widen_type(declared_type: DataType | None, shape: Shape | None) -> DataType:
    """Extend the declared type with any additional fields found in the data.

    New fields that have mixed types, or contain only nulls or empty objects, are kept as JSON strings.
    """
    if isinstance(declared_type, StructType) or (
        declared_type is None and shape and isinstance(shape, dict)
    ):
        declared = {field.name: field.dataType for field in declared_type or ()}
        inferred = shape if isinstance(shape, dict) else {}
        return StructType(
            [
                StructField(name, widen_type(declared.get(name), inferred.get(name)))
                for name in declared | inferred
            ]
        )
    if declared_type is not None:
        return declared_type
    if isinstance(shape, list):
        return ArrayType(widen_type(None, shape[0]))
    return _SPARK_TYPES.get(shape or None, StringType())


def resolve_case_collisions(
    data_type: DataType, taken: tuple[str, ...] = ()
) -> DataType:
    """Rename fields that collide case-insensitively with each other or with the names in ``taken``.

    JSON distinguishes ``id`` from ``ID`` but Spark tables don't, so the non-lowercase name gets an underscore suffix.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(resolve_case_collisions(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in taken}
    resolved_names = {}
    for original in sorted(data_type.names, key=lambda name: name != name.lower()):
        name = original
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        resolved_names[original] = name
    return StructType(
        [
            StructField(
                resolved_names[field.name], resolve_case_collisions(field.dataType)
            )
            for field in data_type
        ]
    )
