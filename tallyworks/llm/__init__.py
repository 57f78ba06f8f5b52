"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame with `doc_id` and `text` and handles edge cases the same way:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Rows with a null `doc_id` cannot be identified in the output and are dropped.
- Rows are deduplicated by `doc_id`, keeping the row whose text sorts first (nulls last).
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
