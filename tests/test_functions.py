"""Edge-case tests for the column functions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchlake.functions import text
from matchlake.functions.dates import parse_date
from matchlake.functions.means import (
    decimal_terms,
    integer_mean,
    mean_of_terms,
    rounded_ratio,
)
from matchlake.functions.scores import outcome_label
from matchlake.sources.inline import create_inline_table


def apply_column_function(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in create_inline_table(
            spark, ([value] for value in values), f"v {data_type}"
        )
        .select(function(F.col("v")))
        .collect()
    ]


def test_parse_date_uses_first_ten_characters(spark):
    valid_dates = [
        "2020-02-29",
        "2020-02-29 23:59:59",
        "2020-02-29T23:59:00-11:00",
        "2020-02-290",
    ]
    assert (
        apply_column_function(spark, parse_date, valid_dates) == [date(2020, 2, 29)] * 4
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_dates = [
        None,
        "",
        "2019-02-29",
        "2020-13-01",
        "2020-1-2",
        "2020",
        "09/03/2011",
        " 2020-01-01",
        "0000-01-01",
        "２０２０-01-01",
    ]
    assert apply_column_function(spark, parse_date, invalid_dates) == [None] * len(
        invalid_dates
    )


def test_strict_parsing_raises_only_on_malformed_dates(spark):
    assert apply_column_function(
        spark, lambda v: parse_date(v, strict=True), [None, "2011-03-09"]
    ) == [None, date(2011, 3, 9)]
    with pytest.raises(PySparkException, match="unreadable date: 09/03/2011"):
        apply_column_function(
            spark, lambda v: parse_date(v, strict=True), ["09/03/2011"]
        )


def test_outcome_label_treats_null_score_as_draw(spark):
    scores_df = create_inline_table(
        spark, [(2, 1), (1, 1), (0, 1), (None, 1)], "home int, away int"
    )
    labels = scores_df.select(outcome_label(F.col("home"), F.col("away"))).collect()
    assert [row[0] for row in labels] == ["local", "empate", "visitante", "empate"]


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-130, 131)
        for denominator in (1, 3, 8, 40, 200, 400)
    ]
    df = create_inline_table(spark, pairs, "top bigint, bottom bigint").select(
        rounded_ratio(F.col("top"), F.col("bottom"))
    )
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    assert [row[0] for row in df.collect()] == expected


def test_integer_mean_rounds_half_up_and_ignores_nulls(spark):
    assert apply_column_function(
        spark, integer_mean, [2] + [1] * 39 + [None], "int"
    ) == [1.03]


@pytest.mark.parametrize(
    ("durations", "mean"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.1, 0.2, 0.015], 0.11),
        ([1.0, None], 1.0),
        ([None], None),
        ([4e12] * 3, 4e12),
        ([1e19, 1.0], 5e18),
        ([1e300, -1e300, 1.0], 0.33),
    ],
)
def test_mean_durations_are_exact(spark, durations, mean):
    assert apply_column_function(
        spark, lambda value: mean_of_terms(*decimal_terms(value)), durations, "double"
    ) == [mean]


def test_only_ascii_whitespace_is_collapsed(spark):
    values = [" a  b\tc\r\n\x0b\fd ", "a\xa0\xa0b", "\n", " \t "]
    assert apply_column_function(spark, text.collapse_whitespace, values) == [
        "a b c d",
        "a\xa0\xa0b",
        "",
        "",
    ]


def test_stripped_characters_do_not_split_tokens(spark):
    assert apply_column_function(
        spark, text.words_of, ["Left-back, Barcelona's Piqué\tin 2020 real\xa0time"]
    ) == [["leftback", "barcelonas", "piqu", "realtime"]]


def test_phrases_match_literally_across_line_breaks(spark):
    values = [
        "real\n  madrid",
        "unreal madridista",
        "realmadrid",
        "real\xa0madrid",
        "1. fc",
        "1x fc",
    ]
    actual = apply_column_function(
        spark, lambda v: text.has_any_phrase(v, ["Real Madrid", "1. FC"]), values
    )
    assert actual == [True, True, False, False, True, False]


def test_fold_only_lowercases_and_strips_diacritics(spark):
    assert apply_column_function(
        spark, text.fold, ["PiquÉ", "Piqué", "İß ø", None]
    ) == ["pique", "pique", "iß ø", None]


@pytest.mark.parametrize(
    ("name", "holding", "lacking"),
    [
        (
            "alba",
            ["alba", "j. alba,", "x_alba-y", "albania alba"],
            ["albania", "alba9", "жalba"],
        ),
        ("de jong", ["(de jong)"], ["de  jong", "made jong"]),
        ("jr.", ["jr.", "a jr. b", "jr.."], ["jr.x", "jr"]),
    ],
)
def test_word_boundary_markers_match_whole_words(spark, name, holding, lacking):
    actual = apply_column_function(
        spark,
        lambda v: text.mark_word_boundaries(v).contains(
            text.mark_word_boundaries(F.lit(name))
        ),
        holding + lacking,
    )
    assert actual == [True] * len(holding) + [False] * len(lacking)


@pytest.mark.parametrize(
    "phrase",
    [" liga", "liga ", "La Liga", "la  liga", "la\tliga", "la\xa0liga", " ", "a.l"],
)
def test_has_phrase_matches_literal_substring_of_collapsed_text(spark, phrase):
    texts = ["obligation", " liga\n", "la \n liga es", "la\xa0liga", "la\tliga", "a.l"]
    collapsed = [b" ".join(value.encode().split()).decode() for value in texts]
    assert apply_column_function(
        spark, lambda v: text.has_phrase(v, phrase), texts
    ) == [phrase.lower() in value for value in collapsed]


def test_has_phrase_rejects_empty_phrase(spark):
    with pytest.raises(ValueError, match="must not be empty"):
        text.has_phrase(F.lit("text"), "")
