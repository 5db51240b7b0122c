"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null ``doc_id`` are dropped;
- other columns are not read, so their names cannot collide; filters pass them through unchanged;
- empty input produces an empty result;
- a *word* is a maximal run of characters other than ASCII whitespace.
"""
