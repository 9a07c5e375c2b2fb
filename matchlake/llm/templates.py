"""Main text extraction from web pages by per-host template inference (Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector holds its count on each page of its host. Tokens generated by the same part of a
   template share a vector, so frequent tokens are grouped by vector into equivalence classes.
2. A class is valid if, on nearly all of its pages, its tokens appear in the same order and nest properly among
   the other classes. The valid classes form the template. The content between their tokens is a slot.
3. Slot metrics are aggregated per host. The innermost slot that contains most of the varying prose is the
   article; static template text and link-only slots are excluded from it.

A host with few pages gives little evidence of its template, so markup that identifies an element as boilerplate,
such as ``nav`` or ``class="comments"``, is also used. No step collects all of a host's pages in one task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm import words
from matchlake.llm.html_tokens import (
    ARTICLE,
    CLOSE,
    CONTAINER,
    FURNITURE,
    HEADLINE,
    N_TOKEN_KINDS,
    LIST,
    TEXT,
    Page,
    tokenise,
)
from matchlake.llm.rows import materialize_for_join
from matchlake.storage.scratch import ScratchSpace

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OUTLINE_SCHEMA = (
    "host long, weight long, tokens array<long>, chars array<int>, linked array<int>"
)
_MEASURES = ("pages", "broken", "occurrences", "chars", "linked", "prose", "page_prose")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for template inference.

    A class must appear on at least ``min_support`` of its host's pages, and be out of order on at most
    ``max_broken`` of those. Text and link lists are excluded only if seen on at least ``min_pages`` pages. A slot
    is a menu if its link density exceeds ``menu_links``, and an article candidate if its share of its pages' prose
    exceeds ``main_prose``.
    """

    min_support: float = 0.1
    max_broken: float = 0.1
    min_pages: int = 4
    menu_links: float = 0.8
    main_prose: float = 0.6


def infer_templates(
    pages: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Infer one template row per host from ``(url, html)`` rows.

    ``main`` lists the tokens that open a main content slot, and ``left_out`` the tokens to exclude. A template is
    at most ``1 / min_support`` times as long as its host's average page. A page whose URL is null or has no
    hostname is treated as its own host.
    """
    with ScratchSpace(pages.sparkSession) as scratch:
        keyed_pages = pages.select(
            _host_key(), F.xxhash64("html").alias("weight"), _valid_utf8_html()
        )
        outlines = scratch.save(keyed_pages.mapInArrow(_outline_pages, _OUTLINE_SCHEMA))
        classes = materialize_for_join(
            _find_equivalence_classes(outlines, thresholds),
            16 * F.size(F.flatten("classes")),
            scratch,
        )
        schema = ", ".join(f"{name} long" for name in ("host", "token", *_MEASURES))
        slots = outlines.join(classes, "host").mapInArrow(_measure_slots, schema)
        slots = slots.groupBy("host", "token").agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )

        kind = F.col("token") % N_TOKEN_KINDS
        n_pages = F.col("pages")
        is_menu = kind.isin(LIST, CONTAINER) & (
            F.col("linked") > thresholds.menu_links * F.col("chars")
        )
        is_once_per_page = F.col("occurrences") <= (1 + thresholds.max_broken) * n_pages
        has_most_prose = F.col("prose") > thresholds.main_prose * F.col("page_prose")
        is_main = kind.isin(CONTAINER, ARTICLE) & is_once_per_page & has_most_prose
        is_excluded = (n_pages >= thresholds.min_pages) & (
            (kind == TEXT) | is_menu & ~is_main
        )
        templates = (
            slots.filter(F.col("broken") <= thresholds.max_broken * n_pages)
            .groupBy("host")
            .agg(
                F.collect_list(F.when(is_main, F.col("token"))).alias("main"),
                F.collect_list(F.when(is_excluded, F.col("token"))).alias("left_out"),
            )
        )
        return materialize_for_join(
            templates, 8 * (F.size("main") + F.size("left_out"))
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``(page_id, url, text)``, where ``text`` holds the page's article blocks in order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. Null, empty and
    malformed markup yield any available text, possibly none. If a host has no template, only elements marked up
    as boilerplate are excluded.
    """
    joined = pages.select("page_id", "url", _host_key(), _valid_utf8_html()).join(
        templates, "host", "left"
    )
    return joined.mapInArrow(
        _extract_batches,
        joined.select("page_id", "url", F.col("html").alias("text")).schema,
    )


def _host_key() -> Column:
    hostname = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    return (
        F.when(hostname != "", F.xxhash64(hostname))
        .otherwise(F.xxhash64("html", F.lit(0)))
        .alias("host")
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8("html").alias("html")


def _find_equivalence_classes(outlines: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return ``(host, classes)``, with classes sorted by descending support and their tokens by average position.

    Occurrence vectors are never materialized. Each is identified by its dot product with random per-page weights,
    which supports partial aggregation. A class without a tag is repeated content, not template, and is dropped.
    """
    occurrences = outlines.select("host", F.explode("tokens").alias("token"), "weight")
    first_occurrences = outlines.select(
        "host", F.posexplode(F.array_distinct("tokens")).alias("place", "token")
    )
    token_stats = (
        occurrences.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("host", "token")
        .agg(
            F.sum(F.col("weight").cast("decimal(28, 0)")).alias("vector"),
            F.count("place").alias("support"),
            F.sum("place").alias("places"),
        )
    )
    is_tag = F.col("token") % N_TOKEN_KINDS != TEXT
    support = F.col("support")
    frequent = token_stats.filter(is_tag | (support >= thresholds.min_pages)).join(
        outlines.groupBy("host").count(), "host"
    )
    frequent = frequent.filter(support >= thresholds.min_support * F.col("count"))
    classes = frequent.groupBy("host", "vector", "support").agg(
        F.sort_array(F.collect_list(F.struct("places", "token")))["token"].alias(
            "tokens"
        ),
        F.bool_or(is_tag).alias("has_tag"),
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("support", F.size("tokens"), "tokens")), asc=False
    )
    return (
        classes.filter("has_tag").groupBy("host").agg(ranked["tokens"].alias("classes"))
    )


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "html"):
        pages = [tokenise(markup) for markup in batch["html"].to_pylist()]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "weight": batch["weight"],
                "tokens": pa.array(
                    [page.tokens for page in pages], pa.list_(pa.int64())
                ),
                "chars": pa.array(
                    [list(map(len, page.texts)) for page in pages], pa.list_(pa.int32())
                ),
                "linked": pa.array(
                    [page.linked for page in pages], pa.list_(pa.int32())
                ),
            }
        )


def _convert_once_per_host[T](
    batch: pa.RecordBatch, column: str, convert: Callable[[list], T]
) -> Iterator[T]:
    """Yield ``convert`` of each row's list, cached per host. The list must be the same in all rows of a host."""
    cache = {}
    for i, host in enumerate(batch["host"].to_pylist()):
        if host not in cache:
            cache[host] = convert(batch[column][i].as_py() or [])
        yield cache[host]


def _index_class_tokens(classes: list[list[int]]) -> dict[int, tuple[int, int, int]]:
    """Map each token to its class rank, its position in the class, and the class size."""
    return {
        token: (rank, position, len(members))
        for rank, members in enumerate(classes)
        for position, token in enumerate(members)
    }


def _find_broken_classes(
    tokens: list[int], places: dict[int, tuple[int, int, int]]
) -> set[int]:
    """Return the ranks of classes that are out of order on this page or improperly nested with a higher-support class."""
    members = [places[token] for token in tokens if token in places]
    next_position = defaultdict(int)
    broken = set()
    for rank, position, size in members:
        if position != next_position[rank]:
            broken.add(rank)
        next_position[rank] = (position + 1) % size
    open_classes = []
    for rank, position, size in members:
        if rank in broken:
            continue
        if position == 0:
            open_classes.append(rank)
        while rank not in broken and open_classes[-1] != rank:
            lower_support_rank = max(rank, open_classes[-1])
            broken.add(lower_support_rank)
            open_classes.remove(lower_support_rank)
        if rank not in broken and position == size - 1:
            open_classes.pop()
    return broken


def _measure_page(
    tokens: list[int], chars: list[int], linked: list[int], places: dict
) -> Iterator[tuple[int, ...]]:
    """Yield ``(token, *_MEASURES)`` for each distinct token on the page that belongs to a class."""
    # One stack entry per open element: its token, whether it is in boilerplate, and the running totals at its start.
    stack = [(0, False, 0, 0, 0, 0)]
    slot_totals = defaultdict(lambda: [0, 0, 0, 0, 0])
    total_chars = total_linked = total_varying = total_constant = 0
    for token, n_chars, n_linked in zip(tokens, chars, linked):
        kind = token % N_TOKEN_KINDS
        if kind == CLOSE:
            open_token, _, start_chars, start_linked, start_varying, start_constant = (
                stack.pop()
            )
            sums = slot_totals[open_token]
            sums[0] += 1
            sums[1] += total_chars - start_chars
            sums[2] += total_linked - start_linked
            sums[3] += total_varying - start_varying
            sums[4] += total_constant - start_constant
        elif kind != TEXT:
            stack.append(
                (
                    token,
                    stack[-1][1] or kind == FURNITURE,
                    total_chars,
                    total_linked,
                    total_varying,
                    total_constant,
                )
            )
        elif not stack[-1][1]:
            total_chars = total_chars + n_chars
            total_linked = total_linked + n_linked
            if token in places:
                total_constant += n_chars - n_linked
            else:
                total_varying += n_chars - n_linked
    broken = _find_broken_classes(tokens, places)
    for token in places.keys() & tokens:
        n_occurrences, n_chars, n_linked, n_varying, n_constant = slot_totals[token]
        prose = n_varying if total_varying else n_constant
        yield token, 1, places[token][
            0
        ] in broken, n_occurrences, n_chars, n_linked, prose, total_varying or total_constant


def _measure_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outlines = (
            map(np.ndarray.tolist, batch[name].to_numpy(False))
            for name in ("tokens", "chars", "linked")
        )
        page_metrics = map(
            _measure_page,
            *outlines,
            _convert_once_per_host(batch, "classes", _index_class_tokens),
        )
        rows_by_page = [
            np.fromiter(chain.from_iterable(metrics), np.int64).reshape(
                -1, 1 + len(_MEASURES)
            )
            for metrics in page_metrics
        ]
        hosts = np.repeat(
            batch["host"].to_numpy(), [len(rows) for rows in rows_by_page]
        )
        yield pa.record_batch(
            [hosts, *np.concatenate(rows_by_page).T], ["host", "token", *_MEASURES]
        )


def _find_main_slot(tokens: list[int], main: set[int]) -> int:
    """Return the page's innermost ``main`` slot, or its enclosing ``article``, if any, to preserve the title."""
    path, deepest_path = [], tokens[:1]
    for token in tokens:
        if token % N_TOKEN_KINDS == CLOSE:
            path.pop()
        elif token % N_TOKEN_KINDS != TEXT:
            path.append(token)
            if token in main and len(path) > len(deepest_path):
                deepest_path = path.copy()
    return next(
        (token for token in reversed(deepest_path) if token % N_TOKEN_KINDS == ARTICLE),
        deepest_path[-1],
    )


def _extract_article(page: Page, main: set[int], left_out: set[int]) -> str:
    """Extract the main slot's varying text blocks, prepending the last preceding headline if the slot has none.

    If no block varies, the host's pages are duplicates of one article, so all blocks are kept.
    """
    slot = _find_main_slot(page.tokens, main)
    blocks = []
    headline = []
    has_headline = False
    stack = [(False, False, False)]
    for token, text in zip(page.tokens, page.texts):
        kind, (in_slot, is_excluded, in_headline) = token % N_TOKEN_KINDS, stack[-1]
        if kind == CLOSE:
            stack.pop()
        elif kind != TEXT:
            is_boilerplate = kind == FURNITURE or token in left_out
            stack.append(
                (
                    in_slot or token == slot,
                    is_excluded or is_boilerplate,
                    in_headline or kind == HEADLINE,
                )
            )
        elif in_slot and not is_excluded:
            blocks.append((token, text))
            has_headline |= in_headline and token not in left_out
        elif in_headline and not (is_excluded or blocks or token in left_out):
            headline = [text]
    lines = [text for token, text in blocks if token not in left_out] or [
        text for _, text in blocks
    ]
    return "\n".join(lines if has_headline else headline + lines)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "html"):
        pages = map(tokenise, batch["html"].to_pylist())
        texts = map(
            _extract_article,
            pages,
            _convert_once_per_host(batch, "main", set),
            _convert_once_per_host(batch, "left_out", set),
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
            }
        )
