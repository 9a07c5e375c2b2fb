"""News coverage reports. Unless noted otherwise, they take topic-filtered articles, cleaned or not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.defaults import SKETCH_BITS, STOP_WORDS, TOPICS
from matchlake.functions.dates import parse_date, parse_month
from matchlake.functions.text import has_phrase, normalize_search_text, words_of
from matchlake.operators.relational import (
    with_column_no_pushdown,
    null_safe_join,
    drop_null_rows,
    top_n_per_group,
)
from matchlake.operators.term_search import WatchListMatcher
from matchlake.plans.gold import extract_keywords
from matchlake.schemas import PUBLISH_TIME
from matchlake.storage.scratch import materialize

# A keyword is frequent if it accounts for at least one in this many keyword occurrences.
FREQUENT_KEYWORD_DIVISOR = 1000
# The frequent-items sketch overcounts by at most 3.5 / (4/3 * tracked) of all occurrences: one in 9,000 here.
_MAX_TRACKED_WORDS = 24_000
_SKETCH_FAN_IN = 256


def _frequency_sort_order(metric: str = "frecuencia") -> list[Column]:
    return [F.desc(metric), F.asc("palabra")]


def topic_coverage(articles: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Count articles per source, month and topic. Expects all complete articles, without topic filtering."""
    dated_articles = articles.select(
        "source", parse_month(F.col(PUBLISH_TIME)).alias("month"), "content"
    )
    count_exprs = (F.count_if(has_phrase(F.col("text"), topic)) for topic in topics)
    monthly_counts = (
        with_column_no_pushdown(dated_articles, "text", F.lower("content"))
        .groupBy("source", "month")
        .agg(
            F.count("*").alias("n_all"),
            F.map_from_arrays(F.lit(list(topics)), F.array(*count_exprs)).alias(
                "covering"
            ),
        )
    )
    topic_counts = monthly_counts.select(
        "source", "month", "n_all", F.explode("covering").alias("topic", "n_articles")
    )
    share = (F.col("n_articles") / F.col("n_all")).alias("share")
    return topic_counts.filter(F.col("n_articles") > 0).select(
        "source", "month", "topic", "n_articles", share
    )


def daily_mentions(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Count articles per day and watch-list name. Undated articles get a null day. Supports streaming input."""
    terms = names.select(F.col("name").alias("jugador"), F.lower("name").alias("term"))
    dated_articles = articles.select(
        parse_date(F.col(PUBLISH_TIME)).alias("day"), "content"
    )
    mentions = (
        WatchListMatcher(terms.select("term"))
        .matches(dated_articles, normalize_search_text(F.col("content")))
        .join(terms, "term")
    )
    return mentions.groupBy("day", "jugador").agg(
        F.count("*").alias("menciones_prensa")
    )


def name_co_mentions(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Return pairs of watch-list names that co-occur in articles, with their Jaccard similarity.

    Articles are pre-aggregated by their set of matched names, so pairs are generated once per distinct set.
    """
    terms = names.select("name", F.lower("name").alias("term"))
    matched = WatchListMatcher(terms.select("term")).with_candidates(
        articles, normalize_search_text(F.col("content")), "terms"
    )
    name_sets = materialize(matched.groupBy("terms").count())
    mentions = name_sets.withColumn("term", F.explode("terms"))
    name_counts = (
        mentions.groupBy("term").agg(F.sum("count").alias("n")).join(terms, "term")
    )
    pairs = mentions.select(
        F.col("term").alias("term_a"), F.explode("terms").alias("term_b"), "count"
    )
    pair_counts = pairs.groupBy("term_a", "term_b").agg(F.sum("count").alias("n_both"))
    counts_a = name_counts.toDF("term_a", "n_a", "name_a")
    counts_b = name_counts.toDF("term_b", "n_b", "name_b")
    named_pairs = pair_counts.join(counts_a, "term_a").join(counts_b, "term_b")
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return named_pairs.filter(F.col("name_a") < F.col("name_b")).select(
        "name_a", "name_b", "n_both", "n_a", "n_b", jaccard.alias("jaccard")
    )


def monthly_top_keywords(articles: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` keywords per month, with their counts for the previous calendar month."""
    month_start = F.trunc(parse_date(F.col(PUBLISH_TIME)), "month")
    dated_articles = drop_null_rows(articles.withColumn("start", month_start), "start")
    counts = (
        extract_keywords(dated_articles, "start")
        .groupBy("start", "palabra")
        .agg(F.count("*").alias("frecuencia"))
    )
    word_window = Window.partitionBy("palabra").orderBy("start")
    is_consecutive = F.add_months(F.lag("start").over(word_window), 1) == F.col("start")
    counts = counts.withColumn(
        "previous",
        F.when(is_consecutive, F.lag("frecuencia").over(word_window)).otherwise(0),
    )
    return top_n_per_group(counts, ["start"], _frequency_sort_order(), n).select(
        F.date_format("start", "yyyy-MM").alias("month"),
        "palabra",
        "place",
        "frecuencia",
        "previous",
    )


def source_distinctive_keywords(articles: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` keywords per source by TF-IDF, which downweights words that appear in most articles.

    Term frequency, document frequency and the article count are computed in one pass: each article emits its
    words, its distinct words, and an empty-string sentinel that counts the article itself.
    """
    tokenized = with_column_no_pushdown(
        articles.select("source", "content"), "words", words_of(F.col("content"))
    )
    tokens = F.posexplode(
        F.concat("words", F.array_distinct("words"), F.array(F.lit("")))
    ).alias("nth", "palabra")
    is_occurrence = F.col("nth") < F.col("n_words")
    counts = materialize(
        tokenized.select("source", F.size("words").alias("n_words"), tokens)
        .filter(~F.col("palabra").isin(*STOP_WORDS))
        .groupBy("source", "palabra")
        .agg(
            F.count_if(is_occurrence).alias("frecuencia"),
            F.count_if(~is_occurrence).alias("n_articles"),
        )
    )
    n_articles = counts.filter(F.col("palabra") == "").agg(F.sum("n_articles")).scalar()
    counts = counts.filter(F.col("palabra") != "")
    doc_freqs = counts.groupBy("palabra").agg(F.sum("n_articles").alias("n_using"))
    tfidf = F.round(F.col("frecuencia") * F.ln(n_articles / F.col("n_using")), 6)
    scored = null_safe_join(counts, doc_freqs, ["palabra"]).select(
        "source", "palabra", "frecuencia", tfidf.alias("score")
    )
    return top_n_per_group(scored, ["source"], _frequency_sort_order("score"), n).drop(
        "place"
    )


def approx_vocabulary(articles: DataFrame) -> DataFrame:
    """Count keyword occurrences per source and estimate the distinct keyword count with HyperLogLog."""
    return (
        extract_keywords(articles, "source")
        .groupBy("source")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_estimate(F.hll_sketch_agg("palabra", SKETCH_BITS)).alias(
                "n_distinct"
            ),
        )
    )


def approx_top_keywords(articles: DataFrame) -> DataFrame:
    """Find keywords that account for at least 0.1% of all occurrences, using a frequent-items sketch.

    Only sketches are shuffled, and they are merged in two stages so that no task receives all of them.
    The sketch never underestimates, so no frequent keyword is missed.
    """
    partial_sketches = (
        extract_keywords(articles)
        .groupBy((F.spark_partition_id() % _SKETCH_FAN_IN).alias("branch"))
        .agg(
            F.count("*").alias("n_words"),
            F.call_function(
                "approx_top_k_accumulate", F.col("palabra"), F.lit(_MAX_TRACKED_WORDS)
            ).alias("sketch"),
        )
    )
    # Group by a constant because Spark fails to combine sketches on empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n_words").alias("n_words"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_WORDS)
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * FREQUENT_KEYWORD_DIVISOR)
    )
    word_counts = merged_sketch.select(
        F.inline(F.when(F.col("n_words") > 0, top_k)).alias("palabra", "frecuencia"),
        "n_words",
    )
    return word_counts.filter(
        F.col("frecuencia") * FREQUENT_KEYWORD_DIVISOR >= F.col("n_words")
    )
