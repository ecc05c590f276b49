"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with a long ``doc_id`` column and a string ``text`` column. Unless its
docstring says otherwise, it follows these rules:

- It returns one row per input row, so duplicates are preserved and empty input produces an empty result.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ``doc_id`` is passed through like any other value.
- Columns that it isn't configured to read are ignored, regardless of their names.
"""
