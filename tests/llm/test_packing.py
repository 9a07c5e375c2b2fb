"""Test that sequence packing round-trips exactly and best-fit bin packing matches a linear search."""

import base64
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import packing, queries, tokenizing
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import to_sorted_tuples

RANKS_PATH = Path(tokenizing.default_tokenizer_path())


@pytest.fixture(scope="module")
def plain_encoder():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS_PATH.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "plain",
        pat_str=tokenizing.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.load_encoder(RANKS_PATH.suffix, RANKS_PATH.read_bytes())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("as' é1.\n\t\xa0\u3000\x1f"), min_size=1))
def test_chunked_encoding_matches_whole_text_encoding(plain_encoder, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == list(
        map(plain_encoder.encode_ordinary, texts)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity)), st.just(capacity)
        )
    )
)
def test_best_fit_selects_tightest_bin(case):
    sizes, capacity = case
    free_by_bin = {}
    for size, (bin_id, start) in zip(
        sizes, packing.best_fit(sizes, capacity), strict=True
    ):
        min_free = min(
            (free for free in free_by_bin.values() if free >= size), default=capacity
        )
        assert free_by_bin.get(bin_id, capacity) == min_free == capacity - start
        free_by_bin[bin_id] = min_free - size
    assert list(free_by_bin) == list(range(len(free_by_bin)))


def unpack_segments(sequences, layout):
    """Yield ``(doc_id, offset, token_ids)`` for each segment, validating position IDs and padding."""
    table = sequences.toArrow()
    for row, token_ids, positions in zip(
        table.to_pylist(), *layout.matrices(table), strict=True
    ):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert (
            set(token_ids[row["n_tokens"] :]) <= {layout.end_id}
            and not positions[row["n_tokens"] :].any()
        )
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"])
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            yield doc_id, offset, token_ids[start:end].tolist()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS[:-1], "<|endoftext|> </s>", random_text(rng, 5000)]
    texts += [random_text(rng, size % 30) for size in range(200)]
    return [*enumerate(texts), (None, "no id"), (9, texts[9]), (9, "same id")]


@pytest.mark.parametrize(
    "name", [RANKS_PATH.name, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_round_trip_preserves_tokens_and_splits_only_long_documents(
    spark, tmp_path, plain_encoder, rows, name
):
    tokenizer_path = str(RANKS_PATH.with_name(name))
    output_dir = str(tmp_path / "packed")
    packing.write_packed(
        *packing.pack_documents(
            make_documents(spark, rows), tokenizer_path, 100, pool_bytes=20_000
        ),
        output_dir,
    )
    sequences, layout = packing.read_packed(spark, output_dir)
    is_byte_bpe = not name.endswith(".model")
    encode = (
        plain_encoder.encode_ordinary
        if is_byte_bpe
        else sentencepiece.SentencePieceProcessor(tokenizer_path).encode
    )
    encoded_docs = [
        (doc_id, [*encode(text or ""), layout.end_id]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, token_ids[start : start + 100])
        for doc_id, token_ids in encoded_docs
        for start in range(0, len(token_ids), 100)
    ]
    assert to_sorted_tuples(unpack_segments(sequences, layout)) == to_sorted_tuples(
        expected
    )


def test_packing_does_not_depend_on_partitioning(spark, rows):
    single_partition, multi_partition = (
        packing.pack_documents(
            make_documents(spark, rows).repartition(n), None, 64, 9000
        )[0]
        for n in (1, 5)
    )
    assert to_sorted_tuples(single_partition) == to_sorted_tuples(multi_partition)


def test_read_packed_raises_when_layout_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete set"):
        packing.read_packed(spark, str(tmp_path))


def test_packing_efficiency_exceeds_99_percent(spark, sample):
    assert (
        queries.packed_sequences(spark, sample).groupBy().avg("n_tokens").first()[0]
        > 0.99 * packing.SEQUENCE_LENGTH
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    rows = [
        *[(None, "the same page again")] * 3000,
        *((doc_id, f"page {doc_id} of many") for doc_id in range(300)),
    ]
    sequences = packing.pack_documents(
        make_documents(spark, rows), sequence_length=64, pool_bytes=12_000
    )[0].collect()
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == Counter(
        doc_id for doc_id, _ in rows
    )
    pool_sizes = Counter(row.pool for row in sequences for _ in row.doc_ids)
    assert len(pool_sizes) == 10 and max(pool_sizes.values()) < 420
