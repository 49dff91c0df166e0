"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take documents with ``doc_id`` and ``text`` columns, or web pages with ``page_id`` and
``url`` columns. Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Reports have one row per input row, including duplicates.
- Reports return only their own columns, and filters return exactly their input columns. Extra input
  columns therefore never collide with an operator's columns, regardless of name.
- Empty input produces an empty result with the usual schema.
"""
