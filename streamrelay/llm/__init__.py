"""Operators that turn a crawl of documents into training data.

Each module holds one operator over a DataFrame with ``doc_id`` and ``text``
columns (``pages``: ``page_id`` and ``url``); ``queries`` applies them to a
folder of tables. Words are runs of characters other than ASCII white space.
A null text counts as an empty one.
"""
