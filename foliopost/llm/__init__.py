"""Operators that prepare a text corpus for training a language model.

They extract, filter, deduplicate, score, mix and tokenize documents. Nothing else in the library depends on them.
``queries`` applies each operator to the tables in a data directory.
"""
