"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Documents are rows with a bigint `doc_id` and a
string `text`; other columns may have any names. `queries` applies each operator to a directory of tables.
"""
