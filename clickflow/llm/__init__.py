"""Operators that turn web pages, documents, conversations and embeddings into language-model training data.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
