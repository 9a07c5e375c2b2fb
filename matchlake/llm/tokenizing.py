"""Batch encoding of texts to token ids using a pretrained tokenizer file."""

import base64
import functools
import os
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from matchlake.llm import words

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization regex for byte-level BPE rank files, applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CACHE_SIZE = 2**18
_MAX_CACHED_CHUNK_LENGTH = 64


class Encoder(NamedTuple):
    """A batch tokenizer. ``encode`` takes non-null texts and returns their concatenated ids and per-text offsets."""

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    n_ids: int
    end_id: int


def default_tokenizer_path() -> str:
    """Return the path of ``DEFAULT_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)


def load_encoder(suffix: str, content: bytes) -> Encoder:
    """Load a ``.tiktoken``, ``.json`` or ``.model`` tokenizer. Special token strings are encoded as ordinary text."""
    if suffix == ".tiktoken":
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        end_id = max(ranks.values()) + 1
        return Encoder(_make_chunk_encoder(encoding), end_id + 1, end_id)
    if suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _make_text_encoder(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )
        vocab_size = tokenizer.get_vocab_size()
        end_id = tokenizer.token_to_id(END_OF_TEXT)
        return (
            Encoder(encode, vocab_size + 1, vocab_size)
            if end_id is None
            else Encoder(encode, vocab_size, end_id)
        )
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return Encoder(
            _make_text_encoder(processor.encode),
            processor.vocab_size(),
            processor.eos_id(),
        )
    raise ValueError(
        f"a tokenizer file must end in .tiktoken, .json or .model, not {suffix!r}"
    )


def _make_text_encoder(encode_text: Callable[[str], list[int]]) -> Callable:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(encode_text(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(encoded), words.lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    return encode


def _find_chunk_starts(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a text starts, or where ``SPLIT_PATTERN`` always splits without looking across.

    These split points are before a space adjacent to a visible ASCII character, between an ASCII letter and a
    following ASCII non-letter, and after a single newline between two visible characters.
    """
    padded = np.frombuffer(b"\0\0" + data + b"\0\0", np.uint8)
    lag2 = slice(0, -3)
    lag1 = slice(1, -2)
    current = slice(2, -1)
    lead1 = slice(3, None)
    is_visible = (padded > ord(" ")) & (padded < 127)
    is_letter = (padded | 32) - np.uint8(ord("a")) < 26
    is_start = (padded[current] == ord(" ")) & (is_visible[lag1] | is_visible[lead1])
    is_start |= is_letter[lag1] & ~is_letter[current] & (padded[current] < 128)
    is_start |= is_visible[lag2] & (padded[lag1] == ord("\n")) & is_visible[current]
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def _make_chunk_encoder(encoding: tiktoken.Encoding) -> Callable:
    """Build an encoder that runs BPE once per distinct chunk and produces the same ids as encoding whole texts."""

    def encode_chunk(chunk: bytes) -> bytes:
        return array("I", encoding.encode_ordinary(chunk.decode())).tobytes()

    encode_chunk_cached = functools.lru_cache(_CHUNK_CACHE_SIZE)(encode_chunk)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = words.concat_bytes(texts)
        starts = _find_chunk_starts(data, offsets)
        codes, chunks = words.dictionary_encode_chunks(
            np.frombuffer(data, np.uint8), starts
        )
        encoded = [
            (
                encode_chunk
                if len(chunk) > _MAX_CACHED_CHUNK_LENGTH
                else encode_chunk_cached
            )(chunk)
            for chunk in words.to_object_array(chunks)
        ]
        ids, id_offsets = words.concat_bytes(
            pa.array(encoded, pa.large_binary()).take(codes)
        )
        return (
            np.frombuffer(ids, np.uint32),
            id_offsets[np.searchsorted(starts, offsets)] // 4,
        )

    return encode
