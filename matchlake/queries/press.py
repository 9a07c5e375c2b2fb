"""Reports on news articles."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import press, themes
from matchlake.plans import gold, silver
from matchlake.queries import inputs
from matchlake.sources.export import read_table


def term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-topic articles that mention each watchlist name."""
    return gold.count_term_mentions(
        inputs.load_articles(spark, data_dir),
        read_table(spark, data_dir, "watch_names"),
    )


def name_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article co-occurrence for pairs of watchlist names."""
    return press.name_co_mentions(
        inputs.load_articles(spark, data_dir),
        read_table(spark, data_dir, "watch_names"),
    )


def topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's article count and share per news source and month."""
    return press.topic_coverage(
        silver.filter_complete_articles(read_table(spark, data_dir, "news_articles"))
    )


def monthly_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords per month, with their counts for the previous month."""
    return press.monthly_top_keywords(inputs.load_articles(spark, data_dir))


def source_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keywords per news source by TF-IDF."""
    return press.source_distinctive_keywords(inputs.load_articles(spark, data_dir))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keyword count per news source."""
    return press.approx_vocabulary(inputs.load_articles(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent keywords, with bounded error in their counts."""
    return press.approx_top_keywords(inputs.load_articles(spark, data_dir))


def news_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from on-topic articles and return each theme's top terms and article share."""
    return themes.news_themes(inputs.load_articles(spark, data_dir))
