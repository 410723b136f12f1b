"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and follow these conventions unless
documented otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Each input row produces one output row, so empty input produces empty output.
- ``doc_id`` may be null or duplicated. Rows with the same ID but different text are distinct documents, and rows
  with the same ID and text get the same result.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
"""
