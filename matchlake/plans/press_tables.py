"""Keep the silver articles, gold articles and gold keyword counts in sync with deliveries and topic changes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.plans import gold, silver, tables
from matchlake.plans.incremental import append_files, get_unapplied_files
from matchlake.plans.topics import get_topics, set_topics
from matchlake.session import run_concurrently
from matchlake.sources.csv_files import parse_csv_records
from matchlake.storage.lake import Lake
from matchlake.storage.merge import Merger


def rebuild_press_tables(lake: Lake) -> None:
    """Rebuild the three press tables from bronze and all files delivered since, using the lake's current topics."""
    lake.replace(
        tables.SILVER_NEWS,
        silver.clean_news(lake.read(tables.BRONZE_NEWS), get_topics(lake)),
    )
    news = lake.read(tables.SILVER_NEWS)
    derived = {
        tables.GOLD_NEWS: gold.gold_news(news),
        tables.KEYWORDS: gold.keyword_frequencies(news),
    }
    run_concurrently(
        lake.spark,
        (partial(lake.replace, *write_args) for write_args in derived.items()),
    )
    if lake.has(tables.DELIVERED_PRESS_FILES):
        _apply_press_files(lake, Merger(lake, tables.DELIVERED_PRESS_FILES).stored())


def switch_topics(lake: Lake, topics: Sequence[str]) -> None:
    """Set the topic list for subsequent jobs and rebuild the press tables to match it. Idempotent."""
    set_topics(lake, topics)
    rebuild_press_tables(lake)


def add_press_files(lake: Lake, files: DataFrame) -> None:
    """Ingest on-topic articles from CSV files, given as ``(file_name, body)``, into the press tables once per file.

    The raw files are retained because a different topic list may select other articles from them.
    """
    files = files.select("file_name", "body")
    lake.create(tables.DELIVERED_PRESS_FILES, files)
    append_files(lake, tables.DELIVERED_PRESS_FILES, files, lambda df: df)
    _apply_press_files(lake, files)


def current_mentions(lake: Lake, names: DataFrame) -> DataFrame:
    """Return ``gold.count_term_mentions`` for the silver articles, scanning them only if a name isn't tracked yet."""
    merger = _articles_merger(lake)
    mention_counts = merger.tally()
    if (
        mention_counts is None
        or not names.select("name").subtract(mention_counts.select("jugador")).isEmpty()
    ):
        merger.start_tally(gold.count_term_mentions(merger.stored(), names))
    return (
        merger.tally()
        .groupBy("jugador")
        .agg(F.sum("menciones_prensa").alias("menciones_prensa"))
    )


def _articles_merger(lake: Lake) -> Merger:
    def count_mentions(new_articles: DataFrame) -> DataFrame:
        return gold.count_term_mentions(
            new_articles,
            merger.tally().select(F.col("jugador").alias("name")).distinct(),
        )

    merger = Merger(
        lake,
        tables.SILVER_NEWS,
        receipt_key="file_name",
        tally=count_mentions,
        tally_key=["jugador"],
    )
    return merger


def _apply_press_files(lake: Lake, files: DataFrame) -> None:
    """Apply new files to the press tables. Silver is written last, so its receipts mark fully processed files."""
    topics = get_topics(lake)

    def extract_articles(csv_files: DataFrame) -> DataFrame:
        return silver.clean_news(
            parse_csv_records(csv_files, schemas.RAW_ARTICLE), topics
        )

    def update_keyword_counts(new_files: DataFrame) -> None:
        if not lake.has(tables.SILVER_NEWS_KEYWORDS):
            lake.replace(
                tables.SILVER_NEWS_KEYWORDS,
                gold.keyword_frequencies(lake.read(tables.SILVER_NEWS)),
            )
        counts_merger = Merger(
            lake, tables.SILVER_NEWS_KEYWORDS, ["palabra"], "file_name"
        )
        if (
            pending_files := get_unapplied_files(scratch, counts_merger, new_files)
        ) is not None:
            deltas = gold.keyword_frequencies(
                extract_articles(pending_files)
            ).withColumnRenamed("frecuencia", "added")
            joined = deltas.join(counts_merger.stored(), "palabra", "left").fillna(0)
            total = (F.col("frecuencia") + F.col("added")).alias("frecuencia")
            counts_merger.upsert(
                joined.select("palabra", total),
                receipts=pending_files.select("file_name"),
            )
        lake.replace(tables.KEYWORDS, counts_merger.stored())

    articles_merger = _articles_merger(lake)
    with lake.scratch() as scratch:
        if (
            new_files := get_unapplied_files(scratch, articles_merger, files)
        ) is not None:
            append_to_gold = partial(
                append_files,
                lake,
                tables.GOLD_NEWS,
                new_files,
                lambda df: gold.gold_news(extract_articles(df)),
            )
            run_concurrently(
                lake.spark, [partial(update_keyword_counts, new_files), append_to_gold]
            )
            articles_merger.append(
                extract_articles(new_files), new_files.select("file_name")
            )
