"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Operators that return their
input rows preserve any extra columns, but overwrite those with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
