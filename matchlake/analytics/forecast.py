"""Forecast the latest season's match outcomes from earlier seasons.

A team's strength is its mean goal margin, shrunk towards zero for small samples. Multinomial logistic
regression maps the gap between two strengths to home win, draw and away win probabilities; its
intercepts capture home advantage.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.defaults import AWAY_WIN, DRAW, HOME_WIN
from matchlake.operators.clustering import assemble_features
from matchlake.operators.relational import null_safe_join, drop_null_rows
from matchlake.sources.inline import create_inline_table
from matchlake.storage.scratch import materialize

OUTCOMES = (HOME_WIN, DRAW, AWAY_WIN)
# Goal margins are clipped to this value, since larger wins add no information about team strength.
MAX_MARGIN = 5
# Smoothing prior: the number of pseudo-draws added to each team. Unseen teams get only the prior.
PRIOR_MATCHES = 8
# Strength gaps are rounded to this step for training, which bounds the training table at about 3,000 rows.
GAP_STEP = 0.02
_SIDE_SIGNS = {"home": 1, "away": -1}


def forecast_latest_season(results: DataFrame) -> DataFrame:
    """Return the latest season's actual outcomes and predicted probabilities, training only on earlier seasons."""
    results = drop_null_rows(results, "season")
    latest_season = results.agg(F.max("season")).first()[0]
    margin = F.col("home_team_goal").cast("bigint") - F.col("away_team_goal")
    train_df = results.filter(F.col("season") < F.lit(latest_season)).withColumn(
        "margin", F.greatest(F.least(margin, F.lit(MAX_MARGIN)), F.lit(-MAX_MARGIN))
    )
    team_records = materialize(_aggregate_team_records(train_df))
    model = _fit_outcome_model(
        _with_strength_gap(train_df, team_records, own_margin=F.col("margin"))
    )
    test_df = _with_strength_gap(
        results.filter(F.col("season") == F.lit(latest_season)), team_records
    )
    probabilities = vector_to_array(F.col("probability"))
    return model.transform(assemble_features(test_df, ["gap"])).select(
        "id",
        "resultado",
        *(probabilities[i].alias(f"p_{outcome}") for i, outcome in enumerate(OUTCOMES)),
    )


def _aggregate_team_records(matches: DataFrame) -> DataFrame:
    sides = (
        F.struct(
            F.col(f"{side}_team_api_id").alias("team"),
            (F.col("margin") * sign).alias("margin"),
        )
        for side, sign in _SIDE_SIGNS.items()
    )
    team_margins = drop_null_rows(matches.select(F.inline(F.array(*sides))), "team")
    return team_margins.groupBy("team").agg(
        F.sum("margin").alias("margins"), F.count("*").alias("played")
    )


def _with_strength_gap(
    matches: DataFrame, team_records: DataFrame, own_margin: Column | None = None
) -> DataFrame:
    """Add a ``gap`` column: home team strength minus away team strength.

    For training, pass ``own_margin`` to exclude each match from both teams' records and avoid target leakage.
    """
    strengths = []
    for side, sign in _SIDE_SIGNS.items():
        team_col = f"{side}_team_api_id"
        margins_col = f"{side}_margins"
        played_col = f"{side}_played"
        matches = null_safe_join(
            matches,
            team_records.toDF(team_col, margins_col, played_col),
            [team_col],
            "left",
        )
        total_margin = F.col(margins_col)
        n_matches = F.col(played_col)
        if own_margin is not None:
            total_margin = total_margin - own_margin * sign
            n_matches = n_matches - 1
        strengths.append(
            F.coalesce(total_margin / (n_matches + PRIOR_MATCHES), F.lit(0.0))
        )
    return matches.withColumn("gap", strengths[0] - strengths[1])


def _fit_outcome_model(train_df: DataFrame) -> LogisticRegressionModel:
    label = F.array_position(F.lit(list(OUTCOMES)), F.col("resultado")) - 1
    bin_counts = train_df.groupBy(
        (F.rint(F.col("gap") / GAP_STEP) * GAP_STEP).alias("gap"), label.alias("label")
    ).count()
    # One pseudo-count per outcome on each side of a zero gap keeps all probabilities positive with little data.
    pseudo_counts = [
        (gap, label, 1) for gap in (-1.0, 1.0) for label in range(len(OUTCOMES))
    ]
    smoothed_counts = bin_counts.union(
        create_inline_table(train_df.sparkSession, pseudo_counts, bin_counts.schema)
    )
    # A fixed row order makes the optimiser's sums, and therefore the probabilities, deterministic.
    sorted_counts = materialize(
        smoothed_counts.repartition(1).sortWithinPartitions(*smoothed_counts.columns)
    )
    regression = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1e-4
    )
    return regression.fit(assemble_features(sorted_counts, ["gap"]))
