"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only their
documented columns, so extra columns can have any name. Operators that filter or rewrite a corpus
preserve all input columns; the others return only their own output columns.

Nothing else in the library depends on this package.
"""
