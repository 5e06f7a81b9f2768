"""Prepare language model training data from crawled pages, documents and embeddings.

Every operator takes and returns DataFrames. Operators that add columns preserve all other columns
regardless of name; an input column with the same name as an output column is overwritten.

This package is pickled by value and shipped with tasks, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
