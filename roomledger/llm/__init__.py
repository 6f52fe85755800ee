"""Operators that turn a text corpus into training data for language models.

They take DataFrames with an integer `doc_id` column and a `text` column. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
