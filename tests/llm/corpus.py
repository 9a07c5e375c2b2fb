"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.inline import create_inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé\xa0ÀB 😀 İ",
    "a\x00b \x1c c",
    "!!! ??? ...",
    "x" * 50_000,
]
# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "kept",
    "count",
    "size",
    "copies",
    "lines",
    "spans",
    "group",
    "piece",
    "host",
    "a.b",
    "col",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n)
    ]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(random_words(rng, n))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_fields: str
) -> DataFrame:
    """Create a three-partition DataFrame of ``(doc_id, text)``, any ``extra_fields`` and ``COLLIDING_COLUMNS``."""
    df = create_inline_table(
        spark, rows, ", ".join(["doc_id long", "text string", *extra_fields])
    )
    return df.withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("theirs"))
    ).repartition(3)


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert {
        row[name] for row in result.drop("text").collect() for name in COLLIDING_COLUMNS
    } == {"theirs"}
