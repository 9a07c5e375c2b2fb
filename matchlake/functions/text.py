"""Text normalization, search and tokenization. Whitespace means ASCII whitespace throughout."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.defaults import MIN_KEYWORD_LENGTH

# Matches any run of whitespace except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
# Folded text is lowercase, so an uppercase letter can safely mark word boundaries.
_WORD_BOUNDARY_MARKER = "E"


def normalize_spaces(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim both ends."""
    return F.trim(normalize_spaces(text))


def normalize_search_text(text: Column) -> Column:
    """Lowercase text and normalize its whitespace for name matching."""
    return normalize_spaces(F.lower(text))


def name_join_key(name: Column) -> Column:
    """Trim and lowercase a club name for use as a join key across sources."""
    return F.lower(F.trim(name))


def has_phrase(lowercase_text: Column, phrase: str) -> Column:
    """Check whether lowercase text would contain the lowercased phrase literally after ``collapse_whitespace``.

    The phrase can match inside longer words and across line breaks. Its leading or trailing spaces must also match.
    """
    if not phrase:
        raise ValueError("a term to look for must not be empty")
    if re.search(r"[\t-\r]|  ", phrase):
        return F.when(lowercase_text.isNotNull(), False)
    words = phrase.lower().split(" ")
    has_longest_word = lowercase_text.contains(max(words, key=len))
    if len(words) == 1:
        return has_longest_word
    # Prefilter with a substring search, which is about 20x faster than the regex and rules out most rows.
    return has_longest_word & lowercase_text.rlike(
        r"(?<=\S)\s++(?=\S)".join(map(re.escape, words))
    )


def has_any_phrase(lowercase_text: Column, phrases: Iterable[str]) -> Column:
    """Check whether lowercase text contains at least one of the phrases."""
    return reduce(
        or_, (has_phrase(lowercase_text, phrase) for phrase in phrases), F.lit(False)
    )


def strip_non_letters(text: Column) -> Column:
    """Lowercase text and remove everything except a-z and whitespace, so "Left-back" becomes "leftback"."""
    return F.regexp_replace(F.lower(text), r"[^a-z\s]+", "")


def words_of(text: Column, min_length: int = MIN_KEYWORD_LENGTH) -> Column:
    """Extract words of at least ``min_length`` letters, in order, after applying ``strip_non_letters``."""
    return F.regexp_extract_all(
        strip_non_letters(text), F.lit(f"[a-z]{{{min_length},}}"), 0
    )


def _strip_diacritics(text: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_normalize(text, "NFD"), r"\p{M}+", "")


def fold(text: Column) -> Column:
    """Lowercase text and strip diacritics. Uses an Arrow kernel because Spark has no Unicode decomposition."""
    return F.arrow_udf(_strip_diacritics, "string")(F.lower(text))


def mark_word_boundaries(folded_text: Column) -> Column:
    """Insert boundary markers at both ends of folded text and around each non-alphanumeric character.

    One marked string contains another exactly when the second appears in the first as whole words, so any
    substring search becomes a whole-word search.
    """
    marked = F.regexp_replace(
        folded_text,
        r"[^\p{L}\p{Nd}]",
        f"{_WORD_BOUNDARY_MARKER}$0{_WORD_BOUNDARY_MARKER}",
    )
    return F.concat(F.lit(_WORD_BOUNDARY_MARKER), marked, F.lit(_WORD_BOUNDARY_MARKER))
