"""Operators that turn a text corpus into training data for language models.

Filtering and scoring: ``toxicity``, ``context_mixing``. Deduplication: ``line_dedup``, ``jaccard_join``. Dataset
preparation: ``quotations``, ``mixing``, ``packing``, ``token_files``. Vector search: ``kd_search``, ``graph_search``.
``jobs`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
