"""The transformations used to build the lake tables, each applied in isolation to a full source table.

These queries demonstrate each step and expose its behaviour on dirty data, which the final tables would hide.
Spark built-ins are used directly where available.
"""

from collections.abc import Callable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.defaults import MIN_KEYWORD_LENGTH, STOP_WORDS, TOPICS
from matchlake.functions import dates, means, scores, text
from matchlake.operators import clustering, relational, term_search
from matchlake.operators.ordering import with_row_number
from matchlake.plans import gold, silver, tables
from matchlake.queries import inputs
from matchlake.schemas import PUBLISH_TIME
from matchlake.sources.export import TABLES, read_table
from matchlake.storage.lake import Lake
from matchlake.storage.scratch import materialize

_HOME_GOALS = "home_team_goal"
_AWAY_GOALS = "away_team_goal"
_PLAYER_FEATURES = ("total_acciones", "duracion_media_accion")


def _read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_matches")


def _read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


# Reading and writing lake tables.


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze teams table from the lake."""
    return inputs.create_lake(spark, data_dir).read(tables.BRONZE_TEAMS)


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored results with the year and month partition columns, which exist only in the directory names."""
    return inputs.stored(tables.SILVER_RESULTS, inputs.results(spark, data_dir)).select(
        "id", "date", "year", "month"
    )


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all teams, then fully overwrite the table with the teams that have a non-null name."""
    lake = Lake.in_shared_folder(spark)
    teams = read_table(spark, data_dir, "teams")
    lake.replace(tables.BRONZE_TEAMS, teams)
    lake.replace(
        tables.BRONZE_TEAMS, relational.drop_null_rows(teams, "team_long_name")
    )
    return lake.read(tables.BRONZE_TEAMS)


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write results partitioned by year and month, and count the rows in each partition."""
    stored_df = inputs.stored(tables.SILVER_RESULTS, inputs.results(spark, data_dir))
    partition_path = F.regexp_extract(
        "_metadata.file_path", r"(year=\d+/month=\d+)/[^/]+$", 1
    )
    return stored_df.groupBy(partition_path.alias("folder")).agg(
        F.count("*").alias("n_rows")
    )


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inline table from the topic terms and count the articles containing each term."""
    topics = gold.watch_list(spark, TOPICS)
    return gold.count_term_mentions(
        silver.filter_complete_articles(_read_news(spark, data_dir)), topics
    ).toDF("topic", "n_articles")


# Projections and filters.


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns in a fixed order, including one with a hyphenated name."""
    articles = _read_news(spark, data_dir).withColumnRenamed(
        "publish_time", PUBLISH_TIME
    )
    return articles.select(PUBLISH_TIME, "source", "title")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the team columns to match the gold schema."""
    column_mapping = {
        "team_api_id": "home_team_api_id",
        "team_long_name": "nombre_equipo",
    }
    return read_table(spark, data_dir, "teams").withColumnsRenamed(column_mapping)


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested name fields of the feed's match records into top-level columns."""
    flattened_df = relational.flatten_structs(
        read_table(spark, data_dir, "match_details"), silver.MATCH_DETAIL_FIELD_PATHS
    )
    return flattened_df.select("match_id", *silver.MATCH_DETAIL_FIELD_PATHS)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one column and append four derived columns, without filtering out invalid results."""
    return silver.conform_results(_read_matches(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ``card`` column from the results."""
    return _read_matches(spark, data_dir).drop("card")


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop results with a null score or date. Unparseable dates are kept."""
    columns = (_HOME_GOALS, _AWAY_GOALS, "date")
    return relational.drop_null_rows(_read_matches(spark, data_dir), *columns).select(
        "id", *columns
    )


def filter_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles whose content contains any topic term, including those with a null title."""
    return silver.filter_topics(_read_news(spark, data_dir), "content").select(
        "link", "title"
    )


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles whose content contains the first topic term (case-insensitive)."""
    return (
        _read_news(spark, data_dir)
        .filter(text.has_phrase(F.lower("content"), TOPICS[0]))
        .select("link", "title")
    )


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop articles whose title is null, empty or only spaces."""
    return (
        _read_news(spark, data_dir)
        .filter(F.trim("title") != "")
        .select("link", "title")
    )


def _count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("palabra").agg(F.count("*").alias("frecuencia"))


def filter_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of words of any length, excluding stop words."""
    return _count_words(
        gold.extract_keywords(
            _read_news(spark, data_dir), stop_words=STOP_WORDS, min_length=1
        )
    )


def filter_token_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of words with at least four letters, including stop words."""
    return _count_words(
        gold.extract_keywords(
            _read_news(spark, data_dir), stop_words=(), min_length=MIN_KEYWORD_LENGTH
        )
    )


# Joins.


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join results to home team names. Unmatched keys yield null; duplicate lookup keys duplicate the row."""
    matches = _read_matches(spark, data_dir).select("id", "home_team_api_id")
    return relational.lookup_join(
        matches, gold.team_lookup(read_table(spark, data_dir, "teams"))
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich results with names from the league and country dimension tables."""
    leagues, countries = (
        read_table(spark, data_dir, name) for name in ("leagues", "countries")
    )
    matches = _read_matches(spark, data_dir).select("id", "league_id", "country_id")
    return relational.star_join(
        matches, gold.league_lookup(leagues), gold.country_lookup(countries)
    )


def substring_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player to the watch list names that are substrings of their name (case- and accent-sensitive)."""
    players = inputs.events(spark, data_dir).select("player", "team").distinct()
    joined_df = term_search.substring_join(
        players, "player", read_table(spark, data_dir, "watch_names"), "name"
    )
    return joined_df.select("player", "team", "name")


# Aggregations and sorting.


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every exported table as a load audit."""
    return relational.row_counts(
        {name: read_table(spark, data_dir, name) for name in TABLES}
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results by season, league and country. Null keys form their own group."""
    return (
        _read_matches(spark, data_dir)
        .groupBy(*gold.LEAGUE_SEASON_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def _aggregate_home_goals(
    spark: SparkSession, data_dir: str, aggregate: Callable[[Column], Column]
) -> DataFrame:
    agg_exprs = (
        aggregate(F.col(goal_col)).alias(goal_col)
        for goal_col in (_HOME_GOALS, _AWAY_GOALS)
    )
    return _read_matches(spark, data_dir).groupBy("home_team_api_id").agg(*agg_exprs)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum goals scored and conceded per home team."""
    return _aggregate_home_goals(spark, data_dir, F.sum)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded mean goals per home team, ignoring null scores."""
    return _aggregate_home_goals(spark, data_dir, F.avg)


def group_mean_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean goals per home team, with exact rounding to two decimal places."""
    return _aggregate_home_goals(spark, data_dir, means.integer_mean)


def _sort_with_row_number(df: DataFrame, order: list[str]) -> DataFrame:
    numbered_df = with_row_number(df, [], order, "place")
    return numbered_df.withColumn("place", F.col("place") + 1).orderBy("place")


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort results by season and id (nulls first) and add a 1-based row number."""
    return _sort_with_row_number(
        _read_matches(spark, data_dir).select("season", "id"), ["season", "id"]
    )


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort results by total goals descending (nulls last), then by id, and add a 1-based row number."""
    total_goals = F.col(_HOME_GOALS) + F.col(_AWAY_GOALS)
    df = _read_matches(spark, data_dir).select("id", total_goals.alias("total_goals"))
    sort_keys = {
        "_unknown": F.col("total_goals").isNull(),
        "_fewer": -F.col("total_goals"),
    }
    return _sort_with_row_number(df.withColumns(sort_keys), [*sort_keys, "id"]).drop(
        *sort_keys
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten results by total goals without a full sort."""
    results = inputs.results(spark, data_dir).select("id", "date", "total_goals")
    return results.orderBy(F.desc("total_goals"), "id").limit(10)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five arbitrary rows of the stored silver events, without sorting."""
    lake = Lake.in_shared_folder(spark)
    lake.replace(
        tables.SILVER_EVENTS,
        silver.clean_events(read_table(spark, data_dir, "match_events")),
    )
    return lake.preview(tables.SILVER_EVENTS)


# Column functions.


def _select_result_expr(
    spark: SparkSession, data_dir: str, name: str, value: Column
) -> DataFrame:
    return _read_matches(spark, data_dir).select("id", value.alias(name))


def _select_article_expr(
    spark: SparkSession, data_dir: str, name: str, value: Column
) -> DataFrame:
    return _read_news(spark, data_dir).select("link", value.alias(name))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each match date, returning null if it is missing or unparseable."""
    return _select_result_expr(spark, data_dir, "day", dates.parse_date(F.col("date")))


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year from each match date."""
    return _select_result_expr(
        spark, data_dir, "year", F.year(dates.parse_date(F.col("date")))
    )


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month (1-12) from each match date."""
    return _select_result_expr(
        spark, data_dir, "month", F.month(dates.parse_date(F.col("date")))
    )


def score_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total goals per match, returning null if either score is null."""
    return _select_result_expr(
        spark, data_dir, "total_goals", F.col(_HOME_GOALS) + F.col(_AWAY_GOALS)
    )


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each match outcome, defaulting to a draw if either score is null."""
    return _select_result_expr(
        spark,
        data_dir,
        "resultado",
        scores.outcome_label(F.col(_HOME_GOALS), F.col(_AWAY_GOALS)),
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round event durations to two decimal places, with ties rounded away from zero."""
    return read_table(spark, data_dir, "match_events").select(
        "id", F.round("duration", 2).alias("duration")
    )


def lower_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each title to lowercase."""
    return _select_article_expr(spark, data_dir, "title", F.lower("title"))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each title. Tabs and line breaks are preserved."""
    return _select_article_expr(spark, data_dir, "title", F.trim("title"))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of whitespace in article content, including line breaks, to a single space."""
    return _select_article_expr(
        spark, data_dir, "content", text.collapse_whitespace(F.col("content"))
    )


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase article content and remove everything except letters and whitespace."""
    return _select_article_expr(
        spark, data_dir, "content", text.strip_non_letters(F.col("content"))
    )


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split article content into tokens on whitespace."""
    return _select_article_expr(spark, data_dir, "tokens", F.split("content", r"\s+"))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw token. Articles with null content produce no tokens."""
    return _count_words(
        _read_news(spark, data_dir).select(
            F.explode(F.split("content", r"\s+")).alias("palabra")
        )
    )


# Individual clustering steps, applied to player activity.


def _load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.drop_null_rows(
        inputs.load_player_stats(spark, data_dir), *_PLAYER_FEATURES
    )


def _fit_player_kmeans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, clustering.Segmentation]:
    players = materialize(_load_players(spark, data_dir))
    return players, clustering.fit_kmeans(players, _PLAYER_FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each player's features into an MLlib vector and return it as an array."""
    assembled_df = clustering.assemble_features(
        _load_players(spark, data_dir), _PLAYER_FEATURES
    )
    return assembled_df.select(
        "player", "team", vector_to_array("features").alias("features")
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each player's features to z-scores."""
    return clustering.standardize(
        materialize(_load_players(spark, data_dir)), _PLAYER_FEATURES
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means and return the model in its storage format: scaling and centroid per cluster and feature."""
    return _fit_player_kmeans(spark, data_dir)[1].to_table(spark)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to the nearest centroid and include the squared distance to it."""
    players, model = _fit_player_kmeans(spark, data_dir)
    return model.assign(players, distance="distance")


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids in both standardized and original feature units."""
    unscaled_centroid = F.col("mean") + F.col("centre") * F.col("deviation")
    return kmeans_fit(spark, data_dir).select(
        "cluster", "feature", "centre", unscaled_centroid.alias("value")
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and feature means of each cluster."""
    players, model = _fit_player_kmeans(spark, data_dir)
    feature_means = {feature: F.avg(feature) for feature in _PLAYER_FEATURES}
    return clustering.cluster_profile(
        model.assign(players), model, "size", feature_means
    ).drop("centre", "silhouette")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's mean silhouette score using squared Euclidean distance."""
    players, model = _fit_player_kmeans(spark, data_dir)
    scored_df = clustering.with_silhouette(
        model.assign(players), "cluster", model.scaling.coordinates()
    )
    return scored_df.agg(
        F.count("*").alias("n_points"), F.avg("silhouette").alias("silhouette")
    )
