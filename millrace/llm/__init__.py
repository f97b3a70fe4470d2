"""Preparing text corpora for language-model training: one module per operator.

Every operator takes a table of documents (``doc_id``, ``text``; other columns are
ignored) and treats a null text as an empty one. ``jobs`` applies each operator to the
``documents`` table of a landing root.
"""
