"""Text operators for preparing language-model training data from a table of documents.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (and ``source``
or ``lang`` where it needs them) and ignores all other columns, whatever their
names. A null text counts as an empty one. ``queries`` applies each operator to
the ``documents`` table of a warehouse folder.
"""
