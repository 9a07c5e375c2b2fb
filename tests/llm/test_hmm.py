"""Tests for the hidden Markov model against brute-force path enumeration and on held-out text."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from matchlake.llm import hmm, queries, words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    random_words,
    split_on_whitespace,
)
from tests.support import assert_same_rows

SEQUENCES = [[2], [0, 1, 3, 3, 1], [1, 0], [3, 2, 2, 0, 1]]


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(1)
    return hmm.HmmParams(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def enumerate_state_paths(params, symbols):
    """Yield each state path with the joint probability of that path and ``symbols``."""
    for path in map(
        list, itertools.product(range(len(params.start)), repeat=len(symbols))
    ):
        path_prob = (
            params.start[path[0]] * params.transitions[path[:-1], path[1:]].prod()
        )
        yield path, path_prob * params.emissions[symbols, path].prod()


def test_likelihoods_and_expected_counts_match_brute_force(chain):
    marginals = [
        sum(prob for _, prob in enumerate_state_paths(chain, symbols))
        for symbols in SEQUENCES
    ]
    expected = hmm.HmmParams(*map(np.zeros_like, chain))
    for symbols, marginal in zip(SEQUENCES, marginals):
        for path, prob in enumerate_state_paths(chain, symbols):
            expected.start[path[0]] += prob / marginal
            np.add.at(expected.transitions, (path[:-1], path[1:]), prob / marginal)
            np.add.at(expected.emissions, (symbols, path), prob / marginal)

    batch = np.concatenate(SEQUENCES), words.lengths_to_offsets(
        list(map(len, SEQUENCES))
    )
    log_likelihood, counts = hmm.expected_counts(chain, *batch)
    assert hmm.log_likelihoods(chain, *batch) == pytest.approx(np.log10(marginals))
    assert log_likelihood == pytest.approx(np.log10(marginals).sum())
    assert np.vstack(counts) == pytest.approx(np.vstack(expected))


@pytest.fixture(scope="module")
def trained(spark):
    """Texts in two synthetic languages, their vocabularies, and a model whose lexicon covers only some of the words."""
    rng = random.Random(2)
    vocabs = [random_words(rng, 40), random_words(rng, 40)]
    texts = [
        " ".join(rng.choices(vocabs[i % 2], range(1, 41), k=50)) for i in range(60)
    ] + EDGE_CASE_TEXTS
    texts.append(" ".join(rng.choices(vocabs[0], k=3 * hmm.SEGMENT_TOKENS)))
    model = hmm.train_language_model(
        make_documents(spark, enumerate(texts)), 3, 5, max_common_tokens=30
    )
    return texts, vocabs, model


def tokens(text):
    return [*split_on_whitespace(ascii_lower(text)), None]


def test_training_increases_likelihood_and_keeps_model_normalized(trained):
    *_, model = trained
    assert model.history == sorted(model.history)
    assert (
        model.chain.transitions.sum(axis=1)
        == pytest.approx(1)
        == model.chain.emissions.sum(axis=0)
    )
    assert (
        model.lexicon.masses.sum()
        == model.n_tokens + model.n_distinct + hmm.SHARED_SYMBOLS
    )
    assert 0 < len(model.lexicon.tokens) <= 30


def test_counts_are_exact_for_common_rare_and_unseen_words(spark, trained):
    texts, _, model = trained
    counts = Counter(token for text in texts for token in tokens(text))
    rows = [*enumerate(texts), (None, "never seen ONE"), (1, texts[1])]
    total = counts.total() + len(counts) + 1
    assert_same_rows(
        hmm.score_documents(make_documents(spark, rows), model).drop(
            "score", "perplexity"
        ),
        [
            (
                doc_id,
                len(freqs),
                np.count_nonzero(freqs),
                sum(math.log10((count + 1) / total) for count in freqs),
            )
            for doc_id, freqs in (
                (doc_id, [counts[token] for token in tokens(text)])
                for doc_id, text in rows
            )
        ],
    )


def test_score_depends_on_word_order_and_does_not_underflow(spark, trained):
    _, (vocab_a, vocab_b), model = trained
    texts = [
        vocab_a + vocab_b,
        list(itertools.chain(*zip(vocab_a, vocab_b))),
        vocab_a * 1000,
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    concatenated, interleaved, long_doc = sorted(
        hmm.score_documents(docs, model).collect()
    )
    assert concatenated.base_score == pytest.approx(interleaved.base_score)
    assert concatenated.score > interleaved.score + 20
    assert 30 < long_doc.perplexity < 60


def test_held_out_documents_score_above_unigram_baseline(spark, sample):
    scored = queries.hmm_scores(spark, sample).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scored.doc_id
    ]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    held_out = scored[scored.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.3
