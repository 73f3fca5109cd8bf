"""Corpus preprocessing for language model training: cleaning, deduplication, mixing and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string.
- A null ``doc_id`` sorts last, and rows with the same ``doc_id`` count as one document.
- Columns that an operator does not declare are never read, regardless of their names. Reports omit them, and
  filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate results are materialized as tables under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from quaydesk.operators import components
from quaydesk.session import register_module_for_executors

register_module_for_executors(__name__)
register_module_for_executors(components.__name__)
