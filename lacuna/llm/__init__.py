"""Corpus preprocessing for language model training: filter, deduplicate, redact, tokenize and pack.

The operators take DataFrames or columns, and ``jobs`` applies them to a directory of tables. Nothing else
in Lacuna depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need Lacuna installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
