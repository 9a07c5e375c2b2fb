"""Tests for cross-parsing against a naive substring search, and for its accuracy on held-out documents."""

import random
import re

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.llm import language_id, queries
from matchlake.llm.stages import read_corpus_table
from tests.llm.corpus import make_documents
from tests.support import to_sorted_tuples

# Synthetic test data.
LABELLED = [
    (
        1,
        "the weather is nice and the children are playing in the garden with their friends",
        "en",
    ),
    (
        2,
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden in dem Garten",
        "de",
    ),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (4, "nobody has labelled this", None),
    (5, "12345", "digits"),
    (None, None, "nothing"),
]


def count_phrases(text, reference):
    text, reference = (
        re.sub("[^a-zé]+", " ", raw.lower()).lstrip() for raw in (text, reference)
    )
    count, phrase = 0, None
    for byte in text.encode():
        if phrase is None or phrase + bytes([byte]) not in reference.encode():
            count, phrase = count + 1, b""
        phrase += bytes([byte])
    return count


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé .z", max_size=60), min_size=1, max_size=30),
    st.text("abé ", max_size=200),
)
@example(
    ["a" * 3001, "".join(random.Random(1).choices("ab é", k=9000))],
    "a" * 7 + "b ébab aé",
)
def test_phrase_counts_match_naive_longest_match_search(texts, reference):
    phrase_counts, _ = language_id.count_phrases(
        pa.array(texts), [language_id.build_automaton("xx", reference)]
    )
    assert phrase_counts[:, 0].tolist() == [
        count_phrases(text, reference) for text in texts
    ]


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark):
    automata = language_id.train_language_automata(
        make_documents(spark, LABELLED, "lang string")
    )
    assert [automaton.language for automaton in automata] == ["de", "en", "ru"]
    expected = [
        (1, "THE FRIENDS ARE NICE", "en"),
        (None, "Дети в саду!", "ru"),
        (3, None, "und"),
        (3, None, "und"),
        (4, "", "und"),
        (5, "12 - 😀 \n", "und"),
        (6, "the garden " * 2000 + "die Kinder spielen " * 9000, "de"),
    ]
    predictions = language_id.identify_language(
        make_documents(spark, (row[:2] for row in expected)), automata
    )
    assert to_sorted_tuples(
        predictions.select("doc_id", "lang_pred")
    ) == to_sorted_tuples((doc_id, lang) for doc_id, _, lang in expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions.collect()
    )


def test_returns_undetermined_without_usable_training_data(spark):
    docs = make_documents(spark, LABELLED[4:], "lang string")
    predictions = language_id.identify_language(
        docs, language_id.train_language_automata(docs)
    )
    assert set(to_sorted_tuples(predictions.select("lang_pred", "score"))) == {
        ("und", 0)
    }


def test_references_are_bounded_and_deterministic(spark, sample):
    docs = read_corpus_table(spark, sample, "documents")
    first, second = (
        language_id.train_language_automata(
            docs.repartition(n), all_reference_chars=4096
        )
        for n in (1, 5)
    )
    assert [automaton.moves.tolist() for automaton in first] == [
        automaton.moves.tolist() for automaton in second
    ]
    assert all(900 < 2**automaton.phrase_bits - 256 < 1300 for automaton in first)


def test_held_out_accuracy(spark, sample):
    predictions = queries.languages(spark, sample).join(
        read_corpus_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
        .first()[0]
        > 0.97
    )
