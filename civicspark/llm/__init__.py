"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface; ``jobs`` applies them to the corpus tables
(``documents``, ``labels``, ``benchmark``) and returns compact result tables.
"""
