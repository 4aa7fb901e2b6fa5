"""Text preprocessing for language model training: filtering, deduplication, formatting and tokenisation.

Document operators read two columns, an integer `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as an empty string, and input text is never truncated.
- Every input row produces one output row, including duplicates and rows with a null ID, unless the
  operator's purpose is to drop rows. Empty input produces an empty result.
- Other columns pass through unchanged, including nulls. An input column with the same name as an
  output column is overwritten; no other column names can collide.
"""
