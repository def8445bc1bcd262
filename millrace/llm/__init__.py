"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

The operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text`` columns.
Unless documented otherwise, they all follow these conventions:

- Every row is a document, including duplicate rows and rows with a null id. Null text is treated as empty.
- A word is a run of characters other than space, tab and line breaks (U+0009 to U+000D).
- Texts are never truncated. Empty input produces an empty result with the usual schema.
- Reports have their own schema and ignore extra input columns. Filters pass all input columns
  through unchanged, regardless of their names.

Nothing else in millrace depends on this package.
"""

from millrace.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
