"""Preparation of text corpora for language-model training: one module per operation.

Every operation takes a DataFrame whose columns it is told by name (``doc_id``
and ``text`` unless a docstring says otherwise), ignores other columns and reads
whole texts.  Modules hold the operation and the named jobs that apply it to a
folder of tables.
"""
