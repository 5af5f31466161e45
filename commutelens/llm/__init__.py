"""Operators that turn raw text into training data for language models.

Each module takes and returns DataFrames with the columns of a ``documents``
table (``doc_id``, ``text`` and any others) and works on whole texts of any
length; :mod:`commutelens.llm.queries` applies them to the tables of a folder.
"""
