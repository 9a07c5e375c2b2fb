"""Theme discovery for news articles.

Articles are encoded as L2-normalized TF-IDF vectors over their informative terms, using feature hashing to avoid
storing a vocabulary. Spherical k-means produces fine-grained clusters, which are merged into themes by cosine
similarity. Articles that no theme explains are reclustered until no new themes are found. The number of themes
is therefore inferred from the data, and small themes with rare terms are detected alongside large ones.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.defaults import SEED, STOP_WORDS
from matchlake.functions.text import words_of
from matchlake.operators.clustering import repartition_deterministically
from matchlake.operators.relational import null_safe_join, top_n_per_group
from matchlake.sources.inline import create_inline_table
from matchlake.storage.scratch import ScratchSpace, cached

# Document frequency bounds. Terms outside them are too rare or too common to distinguish themes.
MIN_ARTICLES, MAX_ARTICLE_SHARE = 2, 0.6
# Minimum cosine similarity, after subtracting the corpus mean, for merging two clusters.
THEME_MERGE_THRESHOLD = 0.3
# A theme's squared distance from the corpus mean must be at least this multiple of a same-size random sample's.
SIGNIFICANCE_FACTOR = 2
# A theme explains an article that lies at least this fraction of the way from the corpus mean to the theme's
# centre, measured on the terms that are overrepresented in the theme.
EXPLAINED_SHARE_THRESHOLD = 0.25
_NUM_FEATURES = 2**15
_CLUSTERS_PER_SPLIT = 16
_ARTICLES_PER_TASK = 2000
_THEMES_SCHEMA = "theme int, top_words array<string>, n_articles bigint, share double"


@dataclass
class _Cluster:
    centre: np.ndarray
    n_texts: int


def news_themes(articles: DataFrame, n_words: int = 10, seed: int = SEED) -> DataFrame:
    """Return one row per theme, largest first, with its most distinctive words, article count and article share.

    Each article is assigned to its nearest theme, or to the most common one if it has no informative terms.
    Duplicate articles count towards a theme's size but do not affect clustering.
    """
    with ScratchSpace(articles.sparkSession) as scratch:
        content_counts = articles.groupBy("content").count()
        texts = content_counts.select(
            F.xxhash64("content").alias("text"),
            words_of(F.col("content")).alias("words"),
            "count",
        )
        texts, metrics = scratch.save_measured(
            texts, n_texts=F.count("*"), n_articles=F.sum("count")
        )
        term_counts = scratch.save(
            _extract_informative_terms(texts, metrics["n_texts"])
        )
        labels = texts.select("text", F.lit(0).alias("theme"))
        if not term_counts.isEmpty():
            vectors = scratch.save(_build_tfidf_vectors(term_counts))
            labels = vectors.select(
                "text", _assign_themes(vectors, seed).alias("theme")
            )
        assignments = scratch.save(
            texts.select("text", "count")
            .join(labels, "text", "left")
            .fillna(0, ["theme"])
        )
        theme_sizes = assignments.groupBy("theme").agg(
            F.count("*").alias("n_texts"), F.sum("count").alias("n_articles")
        )
        top_words = _get_top_words(
            term_counts.join(assignments, "text"),
            theme_sizes,
            metrics["n_texts"],
            n_words,
        )
        themes = sorted(
            theme_sizes.join(top_words, "theme", "left").collect(),
            key=lambda row: (-row.n_articles, row.theme),
        )
    total_articles = metrics["n_articles"]
    rows = [
        (i, row.words or [], row.n_articles, row.n_articles / total_articles)
        for i, row in enumerate(themes)
    ]
    return create_inline_table(articles.sparkSession, rows, _THEMES_SCHEMA)


def _extract_informative_terms(texts: DataFrame, n_texts: int) -> DataFrame:
    """Return ``(text, word, times, rarity)`` for each informative term in each text, where ``rarity`` is the IDF."""
    terms = texts.select("text", F.explode("words").alias("word")).filter(
        ~F.col("word").isin(*STOP_WORDS)
    )
    terms = terms.groupBy("text", "word").agg(F.count("*").alias("times"))
    doc_freqs = (
        terms.groupBy("word")
        .count()
        .filter(F.col("count").between(MIN_ARTICLES, MAX_ARTICLE_SHARE * n_texts))
    )
    return null_safe_join(
        terms,
        doc_freqs.select("word", F.ln(n_texts / F.col("count")).alias("rarity")),
        ["word"],
    )


def _build_tfidf_vectors(term_counts: DataFrame) -> DataFrame:
    repeated_words = F.array_repeat("word", F.col("times").cast("int"))
    bags_of_words = term_counts.groupBy("text").agg(
        F.flatten(F.collect_list(repeated_words)).alias("words")
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(numFeatures=_NUM_FEATURES, inputCol="words", outputCol="counts"),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )
    vectors = pipeline.fit(bags_of_words).transform(bags_of_words)
    return vectors.filter(F.array_max(F.unwrap_udt("features")["values"]) > 0).select(
        "text", "features"
    )


def _assign_themes(vectors: DataFrame, seed: int) -> Column:
    """Discover themes and return the index of each vector's nearest theme, where 0 is the most common."""
    clusters, themes = _split_into_clusters(vectors, seed), []
    corpus_mean = _merge_clusters(*clusters).centre if clusters else None
    while clusters:
        candidates = _merge_similar_clusters(themes + clusters, corpus_mean)
        significant = [
            cluster
            for cluster in candidates
            if cluster.n_texts * np.square(cluster.centre - corpus_mean).sum()
            >= SIGNIFICANCE_FACTOR
        ]
        if len(significant) <= len(themes):
            break
        themes = sorted(significant, key=lambda theme: -theme.n_texts)
        directions = np.array(
            [np.maximum(theme.centre - corpus_mean, 0) for theme in themes]
        )
        directions /= np.square(directions).sum(axis=1, keepdims=True)
        max_projection = _best_dot_product(
            vectors, directions, -directions @ corpus_mean, np.max
        )
        clusters = _split_into_clusters(
            vectors.filter(max_projection < EXPLAINED_SHARE_THRESHOLD), seed
        )
    if not themes:
        return F.lit(0)
    # If only one theme is found, add the corpus mean as a catch-all theme for the remaining articles.
    centres = np.array(
        [corpus_mean] * (len(themes) == 1) + [theme.centre for theme in themes]
    )
    return _best_dot_product(
        vectors, centres, -np.square(centres).sum(axis=1) / 2, np.argmax
    ).cast("int")


def _best_dot_product(
    vectors: DataFrame, directions: np.ndarray, offsets: np.ndarray, reducer: Callable
) -> Column:
    """Compute each vector's dot products with ``directions``, add ``offsets`` and apply ``reducer``."""
    broadcast_directions = vectors.sparkSession.sparkContext.broadcast(directions)

    def score_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        rows, cols, weights = map(
            np.asarray,
            (values.value_parent_indices(), indices.flatten(), values.flatten()),
        )
        products = np.column_stack(
            [
                np.bincount(rows, direction[cols] * weights, len(values))
                for direction in broadcast_directions.value
            ]
        )
        return pa.array(reducer(products + offsets, axis=1).astype(float))

    sparse_vector = F.unwrap_udt("features")
    return F.arrow_udf(score_batch, "double")(
        sparse_vector["indices"], sparse_vector["values"]
    )


def _split_into_clusters(vectors: DataFrame, seed: int) -> list[_Cluster]:
    n_texts = vectors.count()
    k = min(_CLUSTERS_PER_SPLIT, math.isqrt(n_texts))
    if k < 2:
        return []
    with cached(
        repartition_deterministically(vectors, ["text"], n_texts, _ARTICLES_PER_TASK)
    ) as vectors:
        predictions = (
            KMeans(k=k, seed=seed, distanceMeasure="cosine")
            .fit(vectors)
            .transform(vectors)
        )
        clusters = (
            predictions.groupBy("prediction")
            .agg(Summarizer.mean(F.col("features")), F.count("*"))
            .collect()
        )
    return [
        _Cluster(mean.toArray(), size)
        for _, mean, size in sorted(clusters, key=lambda row: row.prediction)
    ]


def _merge_clusters(*clusters: _Cluster) -> _Cluster:
    n_texts = sum(cluster.n_texts for cluster in clusters)
    return _Cluster(
        sum(cluster.centre * cluster.n_texts for cluster in clusters) / n_texts, n_texts
    )


def _merge_similar_clusters(
    clusters: list[_Cluster], corpus_mean: np.ndarray
) -> list[_Cluster]:
    """Repeatedly merge the most similar pair until none meets ``THEME_MERGE_THRESHOLD``. Assumes few clusters."""
    while len(clusters) > 1:
        directions = np.array([cluster.centre - corpus_mean for cluster in clusters])
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
        )
        similarities = np.triu(directions @ directions.T, 1)
        if similarities.max() < THEME_MERGE_THRESHOLD:
            break
        closest_pair = np.unravel_index(similarities.argmax(), similarities.shape)
        remaining = [
            cluster for i, cluster in enumerate(clusters) if i not in closest_pair
        ]
        clusters = [*remaining, _merge_clusters(*(clusters[i] for i in closest_pair))]
    return clusters


def _get_top_words(
    term_counts: DataFrame, theme_sizes: DataFrame, n_texts: int, n_words: int
) -> DataFrame:
    """Return each theme's top words, ranked by in-theme minus corpus-wide document share, weighted by IDF."""
    theme_doc_freqs = term_counts.groupBy("theme", "word", "rarity").agg(
        F.count("*").alias("n_using")
    )
    corpus_doc_freqs = theme_doc_freqs.groupBy("word").agg(
        F.sum("n_using").alias("n_all")
    )
    score = (F.col("n_using") / F.col("n_texts") - F.col("n_all") / n_texts) * F.col(
        "rarity"
    )
    word_stats = null_safe_join(
        null_safe_join(theme_doc_freqs, corpus_doc_freqs, ["word"]),
        theme_sizes,
        ["theme"],
    )
    top_words = top_n_per_group(
        word_stats, ["theme"], [score.desc(), F.desc("n_using"), F.col("word")], n_words
    )
    return top_words.groupBy("theme").agg(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words")
    )
