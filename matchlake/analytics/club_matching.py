"""Entity resolution between the feed's clubs and the database's team ids.

Most clubs match on normalized name, ignoring accents, case, punctuation and affixes such as "FC" or "II".
Clubs that share a name or were renamed are resolved from fixtures. If a club's opponent is matched by name, the
database is searched for the team that opponent played on the same date with the same venue and score, and each
hit is a vote for that team. Clubs resolved this way then help resolve their own opponents. Every step joins on
a key reduced to one row, which avoids a pairwise comparison of clubs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import parse_date
from matchlake.functions.text import fold
from matchlake.operators.relational import (
    null_safe_join,
    get_latest_records,
    drop_null_rows,
    top_n_per_group,
)
from matchlake.storage.scratch import materialize, materialize_all

# Legal forms and squad suffixes, which sources include inconsistently.
AFFIXES = (
    "ac",
    "afc",
    "cd",
    "cf",
    "club",
    "fc",
    "fk",
    "ii",
    "sc",
    "sd",
    "sk",
    "sv",
    "ud",
)
# Weight of a name match, in fixture votes.
NAME_MATCH_VOTES = 2
# Minimum accuracy on already resolved clubs for a competition's votes to count.
MIN_ACCURACY = 0.5
# The second pass covers clubs that have no opponent matched by name.
VOTING_PASSES = 2

_CLUB_KEY = ["feed_team_id", "feed_name"]
_FIXTURE_KEY = ["day", "at_home", "scored", "conceded"]


def normalize_club_name(name: Column) -> Column:
    """Normalize a club name and strip its affixes, unless it consists only of affixes."""
    words = F.regexp_extract_all(
        F.replace(fold(name), F.lit(".")), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )
    core_words = F.filter(words, lambda word: ~word.isin(*AFFIXES))
    return F.nullif(
        F.array_join(F.when(F.size(core_words) > 0, core_words).otherwise(words), " "),
        F.lit(""),
    )


def match_clubs(details: DataFrame, teams: DataFrame, results: DataFrame) -> DataFrame:
    """Map each distinct club id and name in the feed to a ``team_api_id``, with supporting evidence.

    ``method`` is ``name`` for a unique name match, ``fixtures`` if resolved by fixture votes, ``ambiguous``
    if several teams tie, and otherwise ``unmatched``. The last two have a null team id.
    """
    valid_teams = drop_null_rows(teams, "team_api_id").select(
        "team_api_id", "team_long_name"
    )
    sides, team_names = materialize_all(
        _get_feed_sides(details),
        valid_teams.withColumn("core", normalize_club_name(F.col("team_long_name"))),
    )
    clubs, opponent_lookup = materialize_all(
        _match_clubs_by_name(sides, team_names), _build_opponent_lookup(results, sides)
    )

    resolved = drop_null_rows(clubs, "named_id").select(
        *_CLUB_KEY, F.col("named_id").alias("team_api_id")
    )
    name_matches = resolved.withColumn("votes", F.lit(0))
    for _ in range(VOTING_PASSES):
        best_candidates = materialize(
            _select_best_candidates(
                _get_fixture_votes(sides, resolved, opponent_lookup).unionByName(
                    name_matches
                ),
                clubs,
                team_names,
            )
        )
        resolved = drop_null_rows(best_candidates, "team_api_id").select(
            *_CLUB_KEY, "team_api_id"
        )

    method = (
        F.when(F.col("team_api_id") == F.col("named_id"), "name")
        .when(F.col("team_api_id").isNotNull(), "fixtures")
        .when(F.greatest("n_namesakes", "n_leaders") > 1, "ambiguous")
        .otherwise("unmatched")
    )
    club_mapping = (
        null_safe_join(clubs, best_candidates, _CLUB_KEY, "left")
        .withColumn("method", method)
        .fillna({"n_confirming": 0})
    )
    canonical_names = team_names.groupBy("team_api_id").agg(
        F.min("team_long_name").alias("team_long_name")
    )
    return null_safe_join(
        club_mapping, canonical_names, ["team_api_id"], "left"
    ).select(
        *_CLUB_KEY,
        "team_api_id",
        "team_long_name",
        "method",
        "n_fixtures",
        "n_confirming",
    )


def _match_clubs_by_name(sides: DataFrame, team_names: DataFrame) -> DataFrame:
    """Count the teams matching each feed club's normalized name, and set ``named_id`` if the match is unique."""
    name_lookup = (
        drop_null_rows(team_names, "core")
        .groupBy("core")
        .agg(
            F.count_distinct("team_api_id").alias("n_namesakes"),
            F.min("team_api_id").alias("named_id"),
        )
    )
    clubs = (
        drop_null_rows(sides, "feed_name")
        .groupBy(*_CLUB_KEY)
        .agg(F.count("*").alias("n_fixtures"))
    )
    joined = null_safe_join(
        clubs.withColumn("core", normalize_club_name(F.col("feed_name"))),
        name_lookup,
        ["core"],
        "left",
    )
    return joined.withColumn(
        "named_id", F.when(F.col("n_namesakes") == 1, F.col("named_id"))
    )


def _explode_match_sides(
    home_cols: dict[str, str], away_cols: dict[str, str]
) -> Column:
    """Explode a match into one row per team. Both dicts map team fields and ``scored`` to source columns."""

    def build_side(
        team_cols: dict[str, str], opponent_cols: dict[str, str], at_home: bool
    ) -> Column:
        return F.struct(
            F.lit(at_home).alias("at_home"),
            F.col(opponent_cols["scored"]).cast("bigint").alias("conceded"),
            F.col(team_cols["scored"]).cast("bigint").alias("scored"),
            *(
                F.col(column).alias(name)
                for name, column in team_cols.items()
                if name != "scored"
            ),
            *(
                F.col(column).alias(f"opponent_{name}")
                for name, column in opponent_cols.items()
                if name != "scored"
            ),
        )

    return F.inline(
        F.array(
            build_side(home_cols, away_cols, True),
            build_side(away_cols, home_cols, False),
        )
    )


def _get_feed_sides(details: DataFrame) -> DataFrame:
    columns = (
        "match_date",
        "competition.competition_name",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    )
    home_cols, away_cols = (
        {
            "feed_team_id": f"{side}_team.{side}_team_id",
            "feed_name": f"{side}_team.{side}_team_name",
            "scored": f"{side}_score",
        }
        for side in ("home", "away")
    )
    latest = get_latest_records(
        details.select("match_id", "last_updated", *columns),
        ["match_id"],
        ["last_updated"],
    )
    return latest.select(
        "competition_name",
        parse_date(F.col("match_date")).alias("day"),
        _explode_match_sides(home_cols, away_cols),
    )


def _build_opponent_lookup(results: DataFrame, sides: DataFrame) -> DataFrame:
    """Map date, venue, score and ``opponent_id`` to a ``team_api_id`` on the feed's dates, dropping ambiguous keys."""
    home_cols, away_cols = (
        {"id": f"{side}_team_api_id", "scored": f"{side}_team_goal"}
        for side in ("home", "away")
    )
    feed_day_results = results.withColumnRenamed("date", "day").join(
        sides.select("day").distinct(), "day", "left_semi"
    )
    result_sides = drop_null_rows(
        feed_day_results.select("day", _explode_match_sides(home_cols, away_cols)),
        "id",
        "opponent_id",
    )
    candidates = result_sides.groupBy(*_FIXTURE_KEY, "opponent_id").agg(
        F.min("id").alias("team_api_id"), F.max("id").alias("last_id")
    )
    return candidates.filter(F.col("team_api_id") == F.col("last_id")).drop("last_id")


def _get_fixture_votes(
    sides: DataFrame, resolved: DataFrame, opponent_lookup: DataFrame
) -> DataFrame:
    """Count one vote for each fixture against a ``resolved`` club that matches a database result.

    A cup match missing from the database can falsely match a league result on the same date, so each
    competition is first validated on its fixtures between two resolved clubs.
    """
    opponent_key = [f"opponent_{column}" for column in _CLUB_KEY]
    with_opponent_id = null_safe_join(
        sides, resolved.toDF(*opponent_key, "opponent_id"), opponent_key
    )
    matched = null_safe_join(
        with_opponent_id, opponent_lookup, [*_FIXTURE_KEY, "opponent_id"]
    )
    votes = materialize(
        matched.groupBy("competition_name", *_CLUB_KEY, "team_api_id").agg(
            F.count("*").alias("votes")
        )
    )

    n_correct = F.sum(
        F.when(F.col("team_api_id") == F.col("known_id"), F.col("votes")).otherwise(0)
    )
    labeled_votes = null_safe_join(
        votes, resolved.toDF(*_CLUB_KEY, "known_id"), _CLUB_KEY
    )
    club_accuracy = labeled_votes.groupBy("competition_name", *_CLUB_KEY).agg(
        (n_correct / F.sum("votes")).alias("accuracy")
    )
    competition_accuracy = club_accuracy.groupBy("competition_name").agg(
        F.avg("accuracy").alias("accuracy")
    )
    reliable_competitions = competition_accuracy.filter(
        F.col("accuracy") >= MIN_ACCURACY
    )
    return null_safe_join(
        votes, reliable_competitions, ["competition_name"], "left_semi"
    ).drop("competition_name")


def _select_best_candidates(
    votes: DataFrame, clubs: DataFrame, team_names: DataFrame
) -> DataFrame:
    """Return each club's top-scoring team and its vote count. On a tie, both are null and ``n_leaders`` exceeds 1."""
    vote_totals = votes.groupBy(*_CLUB_KEY, "team_api_id").agg(
        F.sum("votes").alias("votes")
    )
    name_bonus = (
        drop_null_rows(team_names, "core")
        .groupBy("team_api_id", "core")
        .agg(F.lit(NAME_MATCH_VOTES).alias("for_name"))
    )
    candidates = null_safe_join(
        null_safe_join(vote_totals, clubs, _CLUB_KEY),
        name_bonus,
        ["team_api_id", "core"],
        "left",
    )
    score = F.col("votes") + F.coalesce("for_name", F.lit(0))
    # Teams that share the club's name but have no votes aren't in candidates, yet must still be outscored.
    eligible = candidates.filter(
        (F.coalesce("n_namesakes", F.lit(0)) < 2) | (score > NAME_MATCH_VOTES)
    )
    top_candidates = top_n_per_group(
        eligible, _CLUB_KEY, [score.desc(), F.desc("for_name")], 1, share_ties=True
    )
    is_unique = F.count("*") == 1
    return top_candidates.groupBy(*_CLUB_KEY).agg(
        F.count("*").alias("n_leaders"),
        F.when(is_unique, F.min("team_api_id")).alias("team_api_id"),
        F.when(is_unique, F.min("votes")).alias("n_confirming"),
    )
