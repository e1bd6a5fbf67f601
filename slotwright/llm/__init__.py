"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``; pages are rows with ``page_id``, ``url`` and ``html``.
Nothing else in the library depends on this package.
"""
