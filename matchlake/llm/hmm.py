"""A hidden Markov language model with Baum-Welch training and exact scoring by the scaled forward algorithm.

Tokens are words, with A-Z lowercased, plus one end token per text. The vocabulary is unbounded and stays in a
DataFrame. To bound the size of the broadcast model, a state emits a token in two steps: first a symbol, then
one of that symbol's tokens with probability proportional to its count plus one. Frequent tokens get dedicated
symbols. Rarer tokens share symbols by suffix, and each shared symbol also covers unseen words with that suffix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matchlake.llm import words
from matchlake.storage.scratch import ScratchSpace, materialize

N_STATES = 12
N_ITERATIONS = 8
SHARED_SYMBOLS = 1024
MAX_DEDICATED_SYMBOLS = 15_360
MAX_COMMON_TOKENS = 2**18
SEGMENT_TOKENS = 2048

_END_TOKEN = 0
_MIN_DEDICATED_COUNT = 3
_TEXT_BATCH_BYTES = 4 * 2**20
_SYMBOL_BATCH_BYTES = 2**20


class Lexicon(NamedTuple):
    """The broadcast vocabulary: common ``tokens`` in ascending order, and each symbol's mass (smoothed count)."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray


class HmmParams(NamedTuple):
    """The probabilities ``start[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_tokens`` holds ``(token, count)`` for every token that is not in the lexicon.

    ``history`` holds the log10 likelihood of the training symbols before each iteration.
    """

    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    rare_tokens: DataFrame
    chain: HmmParams
    history: list[float]


def train_language_model(
    docs: DataFrame,
    n_states: int = N_STATES,
    n_iterations: int = N_ITERATIONS,
    seed: int = 0,
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> LanguageModel:
    """Train on all tokens in the ``text`` column. Empty input gives a model that is uniform over its symbols.

    In each iteration, tasks compute expected counts, Spark sums them, and the sums are normalized. Texts are
    split into segments of ``SEGMENT_TOKENS`` to bound the memory use of the backward pass.
    Up to ``max_common_tokens`` token counts are broadcast, and the rest are joined at scoring time.
    """
    texts = docs.select("text")
    sc = docs.sparkSession.sparkContext
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    vocabulary = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    # Log-scale histogram with at most 16 buckets per doubling of the count, so it is safe to collect.
    histogram = (
        vocabulary.groupBy(F.floor(F.log2("count") * 16))
        .agg(
            F.max("count").alias("most"),
            F.count("*").alias("n_distinct"),
            F.sum("count").alias("n_tokens"),
        )
        .collect()
    )
    min_common_count = _find_count_threshold(histogram, max_common_tokens)
    min_dedicated_count = max(
        _find_count_threshold(histogram, MAX_DEDICATED_SYMBOLS),
        min_common_count,
        _MIN_DEDICATED_COUNT,
    )
    lexicon = _build_lexicon(vocabulary, min_common_count, min_dedicated_count)

    params = _init_params(lexicon.masses, n_states, seed)
    history = []
    with ScratchSpace(docs.sparkSession) as scratch:
        segments = texts.mapInArrow(
            partial(_split_into_segments, sc.broadcast(tuple(lexicon))),
            "symbols binary",
        )
        segments = scratch.save(segments.hint("rebalance"))
        for _ in range(n_iterations):
            params, log_likelihood = _baum_welch_step(segments, params)
            history.append(log_likelihood)
    return LanguageModel(
        sum(bucket.n_tokens for bucket in histogram),
        sum(bucket.n_distinct for bucket in histogram),
        lexicon,
        vocabulary.filter(F.col("count") < min_common_count),
        params,
        history,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each text, without truncating it.

    ``score`` is the log10 probability of the text, summed over all state paths. ``base_score`` is a baseline from a
    unigram model with add-one smoothing on the same counts. Null or empty text is scored as just the end token.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.lexicon), tuple(model.chain))
    )
    schema = "doc_id long, n_tokens long, n_common long, common_logs double, symbol_score double, rare array<long>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_score_texts, tables), schema
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        scored = scratch.save(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_df = scored.select("row", F.explode("rare").alias("token")).join(
            model.rare_tokens, "token"
        )
        rare_df = rare_df.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )
        log_count_sum = F.col("common_logs") + F.coalesce("logs", F.lit(0.0))
        score = log_count_sum + F.col("symbol_score")
        return materialize(
            scored.drop("rare")
            .join(rare_df, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                (
                    log_count_sum
                    - F.col("n_tokens")
                    * math.log10(model.n_tokens + model.n_distinct + 1)
                ).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )


def _find_count_threshold(histogram: list[Row], capacity: int) -> int:
    """Return a low count threshold that at most ``capacity`` distinct tokens meet."""
    for bucket in sorted(histogram, key=lambda bucket: -bucket.most):
        capacity -= bucket.n_distinct
        if capacity < 0:
            return bucket.most + 1
    return 1


def _build_lexicon(
    vocabulary: DataFrame, min_common_count: int, min_dedicated_count: int
) -> Lexicon:
    common = (
        vocabulary.filter(F.col("count") >= min_common_count).toArrow().sort_by("token")
    )
    tokens = common["token"].to_numpy()
    counts = common["count"].to_numpy()
    is_dedicated = counts >= min_dedicated_count
    masses = np.concatenate([np.ones(SHARED_SYMBOLS), counts[is_dedicated] + 1])
    by_symbol = vocabulary.filter(F.col("count") < min_dedicated_count).groupBy(
        F.pmod("token", F.lit(SHARED_SYMBOLS))
    )
    for symbol, mass in by_symbol.agg(F.sum(F.col("count") + 1)).collect():
        masses[symbol] += mass
    return Lexicon(
        tokens,
        counts,
        np.where(
            is_dedicated,
            SHARED_SYMBOLS + np.cumsum(is_dedicated) - 1,
            tokens % SHARED_SYMBOLS,
        ),
        masses,
    )


def _init_params(masses: np.ndarray, n_states: int, seed: int) -> HmmParams:
    """Initialize with high self-transition probabilities and randomly perturbed emissions to break symmetry."""
    noise = np.random.default_rng(seed).lognormal(size=(len(masses), n_states))
    return _normalize_params(
        np.ones(n_states), 1 + 2 * n_states * np.eye(n_states), masses[:, None] * noise
    )


def _normalize_params(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> HmmParams:
    return HmmParams(
        start / start.sum(),
        transitions / transitions.sum(axis=1)[:, None],
        emissions / emissions.sum(axis=0),
    )


def _baum_welch_step(segments: DataFrame, params: HmmParams) -> tuple[HmmParams, float]:
    """Run one Baum-Welch iteration and return the updated parameters and the log10 likelihood under ``params``."""
    n_symbols, n_states = params.emissions.shape
    states = [f"state_{state}" for state in range(n_states)]
    params_bc = segments.sparkSession.sparkContext.broadcast(tuple(params))
    schema = ", ".join(["line long", *(f"{state} double" for state in states)])
    totals = (
        segments.mapInArrow(partial(_run_e_step, params_bc, states), schema)
        .groupBy("line")
        .sum(*states)
        .toArrow()
    )
    params_bc.destroy()
    counts = np.zeros((2 + n_states + n_symbols, n_states))
    counts[totals["line"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    log_likelihood, start, transitions, emissions = np.split(
        counts, [1, 2, 2 + n_states]
    )
    # Add one pseudocount per row, split in proportion to state occupancy, to avoid zero probabilities.
    occupancy = emissions.sum(axis=0) + 1
    prior = occupancy / occupancy.sum()
    return _normalize_params(
        start[0] + prior, transitions + prior, emissions + prior
    ), float(log_likelihood[0, 0])


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(distinct, codes, offsets)``, where text ``i`` has tokens ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    A token is a hash of its word. The lowest bits depend only on the word's suffix and identify its shared symbol.
    """
    tokenized = words.split_words(texts, words.LOWER_CASE)
    word_bytes, offsets = words.concat_bytes(tokenized.vocabulary)
    suffix_bytes = np.frombuffer(word_bytes, np.uint8)[
        np.maximum(offsets[1:] - [[1], [2], [3]], offsets[:-1])
    ]
    suffix_hashes = words.splitmix64_finalize([1 << 16, 1 << 8, 1] @ suffix_bytes)
    mask = np.uint64(SHARED_SYMBOLS - 1)
    distinct = (
        words.hash_values(words.to_object_array(tokenized.vocabulary)) & ~mask
        | suffix_hashes & mask
    )
    codes = np.insert(tokenized.codes, tokenized.bounds[1:], len(distinct))
    return (
        np.append(distinct.view(np.int64), _END_TOKEN),
        codes,
        tokenized.bounds + np.arange(len(tokenized.bounds)),
    )


def _look_up_tokens(
    lexicon: Lexicon, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's symbol and count. Tokens that are not in the lexicon get a count of 0."""
    symbols = (tokens % SHARED_SYMBOLS).astype(np.uint16)
    counts = np.zeros(len(tokens), np.int64)
    positions = np.searchsorted(lexicon.tokens, tokens)
    matched = np.flatnonzero(positions < len(lexicon.tokens))
    matched = matched[lexicon.tokens[positions[matched]] == tokens[matched]]
    symbols[matched], counts[matched] = (
        lexicon.symbols[positions[matched]],
        lexicon.counts[positions[matched]],
    )
    return symbols, counts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "text", _TEXT_BATCH_BYTES):
        distinct, codes, _ = _tokenise(batch["text"])
        yield pa.record_batch({"token": distinct, "count": np.bincount(codes)})


def _split_into_segments(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "text", _TEXT_BATCH_BYTES):
        distinct, codes, offsets = _tokenise(batch["text"])
        symbols = _look_up_tokens(Lexicon(*lexicon.value), distinct)[0][codes]
        yield pa.record_batch(
            {
                "symbols": words.to_binary_array(
                    symbols, words.split_segments(offsets, SEGMENT_TOKENS)[0]
                )
            }
        )


def _to_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Pack sequences time-major, longest first. Return the sort order, packed symbols and one slice per time step.

    The sequences active at each step are a prefix of those active at the previous step.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    indices = offsets[order][words.segment_positions(n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    step_offsets = words.lengths_to_offsets(n_active).tolist()
    return order, symbols[indices], list(map(slice, step_offsets, step_offsets[1:]))


def _forward(
    params: HmmParams, symbols: np.ndarray, steps: list[slice]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run the scaled forward pass, yielding P(state | symbols so far) and P(symbol | earlier symbols) per step."""
    predicted = params.start[None, :]
    ones = np.ones_like(params.start)
    for step in steps:
        alpha = params.emissions.take(symbols[step], axis=0)
        alpha *= predicted[: len(alpha)]
        scale = alpha @ ones
        alpha /= scale[:, None]
        yield alpha, scale
        predicted = alpha @ params.transitions


def log_likelihoods(
    params: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each symbol sequence delimited by ``offsets``."""
    order, symbols, steps = _to_time_major(symbols, offsets)
    log_probs = np.zeros(len(order))
    for _, scale in _forward(params, symbols, steps):
        log_probs[: len(scale)] += np.log10(scale)
    return log_probs[np.argsort(order)]


def expected_counts(
    params: HmmParams, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[float, HmmParams]:
    """Run forward-backward and return the log10 likelihood and the expected start, transition and emission counts."""
    _, symbols, steps = _to_time_major(symbols, offsets)
    alphas, scales = zip(*_forward(params, symbols, steps))
    posterior = np.empty((len(params.start), len(symbols)), params.start.dtype)
    transition_sums = np.zeros(params.transitions.shape)
    weighted_beta = alphas[0][:0]
    for step, alpha, scale in zip(reversed(steps), reversed(alphas), reversed(scales)):
        transition_sums += alpha[: len(weighted_beta)].T @ weighted_beta
        beta = np.ones_like(alpha)
        np.matmul(weighted_beta, params.transitions.T, out=beta[: len(weighted_beta)])
        posterior[:, step] = (alpha * beta).T
        weighted_beta = (
            beta * params.emissions.take(symbols[step], axis=0) / scale[:, None]
        )
    symbols = symbols.astype(np.intp)
    emission_counts = np.column_stack(
        [np.bincount(symbols, weights, len(params.emissions)) for weights in posterior]
    )
    log_likelihood = np.log10(np.concatenate(scales)).sum(dtype=float)
    return log_likelihood, HmmParams(
        posterior[:, steps[0]].sum(axis=1, dtype=float),
        transition_sums * params.transitions,
        emission_counts,
    )


def _run_e_step(
    current: Broadcast, states: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's totals as indexed rows: the log likelihood, then start, transition and emission counts."""
    params = HmmParams(*(table.astype(np.float32) for table in current.value))
    totals = np.zeros((2 + len(states) + len(params.emissions), len(states)))
    for batch in words.slice_batches(batches, "symbols", _SYMBOL_BATCH_BYTES):
        data, offsets = words.concat_bytes(batch["symbols"])
        log_likelihood, counts = expected_counts(
            params, np.frombuffer(data, np.uint16), offsets // 2
        )
        totals[0, 0] += log_likelihood
        totals[1:] += np.vstack(counts)
    nonzero_rows = np.flatnonzero(totals.any(axis=1))
    yield pa.record_batch([nonzero_rows, *totals[nonzero_rows].T], ["line", *states])


def _score_texts(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(*tables.value[0])
    params = HmmParams(*tables.value[1])
    for batch in words.slice_batches(batches, "text", _TEXT_BATCH_BYTES):
        distinct, codes, offsets = _tokenise(batch["text"])
        symbols, counts = _look_up_tokens(lexicon, distinct)
        is_rare = (counts == 0)[codes]
        n_rare = words.segment_sums(is_rare, offsets)
        log_mass_sums = words.segment_sums(
            np.log10(lexicon.masses[symbols])[codes], offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_common": np.diff(offsets) - n_rare,
                "common_logs": words.segment_sums(np.log10(counts + 1)[codes], offsets),
                "symbol_score": log_likelihoods(params, symbols[codes], offsets)
                - log_mass_sums,
                "rare": words.to_list_array(
                    distinct[codes[is_rare]], words.lengths_to_offsets(n_rare)
                ),
            }
        )
