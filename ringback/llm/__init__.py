"""Operators that turn a raw text corpus into training data for language models.

Operators take *documents*: a DataFrame with an integer ``doc_id``, a string ``text`` and any
additional columns. Unless documented otherwise, they all follow these rules:

- Null text is treated as empty, and texts are never truncated. Task memory scales with the longest
  single text, not with the corpus size.
- ``doc_id`` may be null or duplicated. When selecting the smallest id, nulls sort last.
- Additional columns are ignored regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
