"""Preparing text corpora for language-model training.

Operators take a ``documents`` frame (``doc_id`` and ``text``; some also
``lang`` and ``source``), read only the columns they name, and return frames
keyed by ``doc_id``. ``queries`` holds one ready-made job per operator over a
data folder.
"""
