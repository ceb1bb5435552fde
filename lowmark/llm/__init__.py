"""Prepare language model training data from a raw text corpus.

Documents are rows with an integer ``doc_id`` and a ``text``; other columns are ignored regardless
of name. Most operators come as a pair: a function that reports on every row, and a filter that
returns the retained rows unchanged. ``lowmark.llm.queries`` runs them on a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
