"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. The more similar the
two are, the fewer phrases are needed. Each phrase costs the bits of a pointer into the reference, which makes
references of different lengths comparable. The language with the lowest total cost is predicted.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.literals import constant_array
from matchlake.llm import words
from matchlake.llm.rows import deterministic_uniform
from matchlake.operators.relational import top_n_per_group

UNDETERMINED = "und"
REFERENCE_CHARS = 32_768
TOTAL_REFERENCE_CHARS = 262_144
PASSAGE_CHARS = 128

_LETTER_PATTERN = r"\p{L}"
_LANE_BYTES = 500
# This byte never occurs in valid UTF-8.
_TEXT_START_MARKER = 0xFF
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class Automaton(NamedTuple):
    """A language's suffix automaton as a transition table: the next state is ``moves[state + columns[byte]]``.

    If a byte cannot extend the current match, the next state is at least ``first_restart``, which indicates
    that the byte starts a new phrase.
    """

    language: str
    columns: bytes
    moves: np.ndarray
    first_restart: int
    phrase_bits: float


def train_language_automata(
    labelled_docs: DataFrame,
    reference_chars: int = REFERENCE_CHARS,
    all_reference_chars: int = TOTAL_REFERENCE_CHARS,
) -> list[Automaton]:
    """Train one automaton per language from ``(text, lang)`` rows, ignoring rows with no label or no letters.

    Each reference is a deterministic uniform sample of passages from the language's distinct texts, capped at
    ``reference_chars``. Languages share a total budget of ``all_reference_chars``, with at least one passage each.
    """
    texts = labelled_docs.select("lang", F.make_valid_utf8("text").alias("text"))
    texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).withColumns(
        {
            "digest": F.xxhash64("text"),
            "n_passages": F.ceil(F.length("text") / PASSAGE_CHARS).cast("int"),
        }
    )
    passage_counts = dict(
        texts.drop("text").distinct().groupBy("lang").sum("n_passages").collect()
    )
    if not passage_counts:
        return []
    sample_size = max(
        min(reference_chars, all_reference_chars // len(passage_counts))
        // PASSAGE_CHARS,
        1,
    )

    # Bottom-k sampling: pre-filter on the random draw so that only likely candidates are extracted and shuffled.
    sample_rates = [
        {"lang": lang, "chance": (2 * sample_size + 20) / n_passages}
        for lang, n_passages in passage_counts.items()
    ]
    sample_rate = F.map_from_entries(
        constant_array(sample_rates, "struct<lang: string, chance: double>")
    )[F.col("lang")]
    candidates = texts.withColumns(
        {
            "chance": sample_rate,
            "nth": F.explode(F.sequence(F.lit(0), F.col("n_passages") - 1)),
        }
    )
    candidates = candidates.withColumn(
        "draw", deterministic_uniform(F.col("digest"), F.col("nth"))
    ).filter("draw < chance")
    passage = F.substring(
        "text", F.col("nth") * PASSAGE_CHARS + 1, PASSAGE_CHARS
    ).alias("passage")
    sample = top_n_per_group(
        candidates.select("lang", "draw", passage).distinct(),
        ["lang"],
        [F.col("draw")],
        sample_size,
    )

    passages_by_lang = defaultdict(list)
    for row in sorted(sample.collect()):
        passages_by_lang[row.lang].append(row.passage)
    return [
        build_automaton(lang, " ".join(passages))
        for lang, passages in passages_by_lang.items()
    ]


def identify_language(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    """Predict each document's language from its full text alone: ``(doc_id, lang_pred, score, bits_per_byte)``.

    Case, digits and ASCII punctuation are ignored. ``score`` is the predicted language's normalized weight, where
    each phrase saved doubles a language's odds, and ``bits_per_byte`` is its cross-entropy. Ties go to the earlier
    automaton. If the text has no letters or ``automata`` is empty, the language is ``UNDETERMINED`` with score 0.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in automata]
    )
    text = F.make_valid_utf8("text")
    sanitized_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.when(text.rlike(_LETTER_PATTERN), text).alias("text"),
    )
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return sanitized_docs.mapInArrow(partial(_identify_batches, tables), schema).fillna(
        {"lang_pred": UNDETERMINED, "score": 0.0}
    )


def build_automaton(language: str, reference: str) -> Automaton:
    """Build the suffix automaton for one reference text."""
    reference_bytes = _normalize_texts(pa.array([reference]))[0][1:].tolist()
    alphabet = [None, _TEXT_START_MARKER, *sorted(set(reference_bytes))]
    columns = bytes(
        alphabet.index(byte) if byte in alphabet else 0 for byte in range(256)
    )
    edges = _build_suffix_transitions([columns[byte] for byte in reference_bytes])

    restart_states = len(edges) + np.arange(len(alphabet), dtype=np.int32)
    transitions = np.tile(restart_states, (len(edges) + len(alphabet), 1))
    for state, state_edges in enumerate(edges):
        for column, target in state_edges.items():
            transitions[state, column] = target
    for column, target in edges[0].items():
        transitions[restart_states[column]] = transitions[target]
    # A phrase is encoded as either a pointer into the reference or a literal byte.
    phrase_bits = float(np.log2(len(reference_bytes) + 256))
    return Automaton(
        language,
        columns,
        transitions.ravel() * len(alphabet),
        len(edges) * len(alphabet),
        phrase_bits,
    )


def count_phrases(
    texts: pa.Array, automata: Sequence[Automaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase count per text and automaton, and the number of bytes parsed per text."""
    stream, offsets = _normalize_texts(texts)
    # Subtract 1 because each text's start marker is parsed as a separate phrase.
    counts = [
        words.segment_sums(
            _run_automaton(stream, automaton) >= automaton.first_restart, offsets
        )
        - 1
        for automaton in automata
    ]
    return np.column_stack(counts), np.diff(offsets) - 1


def _build_suffix_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions using the online construction of Blumer et al. (1985)."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(state_edges: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into a byte stream of lowercase letters and single spaces.

    Each text is prefixed with a start marker. Returns the stream and the text offsets.
    """
    data, offsets = words.concat_bytes(pc.utf8_lower(texts))
    stream = np.insert(
        np.frombuffer(data.translate(_LETTERS_ONLY_TABLE), np.uint8),
        offsets[:-1],
        _TEXT_START_MARKER,
    )
    is_space = stream == ord(" ")
    stream = stream[~(is_space & np.roll(is_space | (stream == _TEXT_START_MARKER), 1))]
    return stream, np.append(np.flatnonzero(stream == _TEXT_START_MARKER), len(stream))


def _run_automaton(stream: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Return the state after each byte, exactly as a sequential scan would.

    The stream is split into lanes, which are scanned in one vectorized pass from a speculative start state. Each
    lane is then rescanned from the previous lane's final state until the scans converge, which takes a few phrases.
    """
    encoded = stream.tobytes().translate(automaton.columns)
    columns = np.frombuffer(encoded + bytes(-len(encoded) % _LANE_BYTES), np.uint8)
    steps = columns.reshape(-1, _LANE_BYTES).T.astype(np.int32, order="C")
    state = 0
    for step in steps:
        step[:] = state = automaton.moves.take(step + state)
    states = steps.T.ravel()
    positions = np.arange(_LANE_BYTES, len(stream), _LANE_BYTES)
    while len(positions):
        expected_states = automaton.moves.take(
            states[positions - 1] + columns[positions]
        )
        is_mismatch = states[positions] != expected_states
        states[positions] = expected_states
        positions = positions[is_mismatch & (positions + 1 < len(stream))] + 1
    return states[: len(stream)]


def _identify_batches(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automata = [Automaton(*table) for table in tables.value] or [
        build_automaton(UNDETERMINED, "")
    ]
    languages = np.array([automaton.language for automaton in automata], object)
    phrase_bits = np.array([automaton.phrase_bits for automaton in automata])
    for batch in words.slice_batches(batches, "text"):
        phrase_counts, n_bytes = count_phrases(batch["text"], automata)
        bits = phrase_counts * phrase_bits
        is_undetermined = (n_bytes == 0) | (not tables.value)
        odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / phrase_bits.mean())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(
                    languages[bits.argmin(axis=1)], pa.string(), is_undetermined
                ),
                "score": pa.array(1 / odds.sum(axis=1), mask=is_undetermined),
                "bits_per_byte": pa.array(
                    bits.min(axis=1) / np.maximum(n_bytes, 1), mask=is_undetermined
                ),
            }
        )
