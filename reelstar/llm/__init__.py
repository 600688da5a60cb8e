"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Other columns may have any
name: reporting operators return only their own columns, and filtering operators preserve the input schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
