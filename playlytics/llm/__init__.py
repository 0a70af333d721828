"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and next to it the
ready-made query that applies it to a whole table. All work on tables of any
size: rows stay in Spark, and what the driver or a broadcast holds is bounded
by a parameter, never by the number of documents.

Documents are rows with an id and a text. Unless an operator says otherwise, a
null text counts as an empty one, and other input columns are left alone.
"""
