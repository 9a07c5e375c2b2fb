"""Literals for embedding small lookup tables in column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def constant_array(values: list, element_type: DataType | str) -> Column:
    """Build an array literal, possibly of structs. It is sent to the JVM in one call and constant-folded."""
    schema = (
        f"array<{element_type}>"
        if isinstance(element_type, str)
        else ArrayType(element_type)
    )
    return F.from_json(
        F.lit(json.dumps(values, default=str, ensure_ascii=False)), schema
    )
