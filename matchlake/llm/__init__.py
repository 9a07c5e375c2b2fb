"""Corpus preparation for language model training: cleaning, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. There are two kinds:

- Scoring operators return one row per input row, with their own output columns. Other input columns are ignored.
- Operators that apply those results preserve the input columns, regardless of their names.

Unless documented otherwise, null text is treated as empty, null ids are passed through like any other id,
duplicate rows get identical results, and empty input produces empty output.
"""
