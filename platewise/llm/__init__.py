"""Training data preparation for LLMs: filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its array code ships with tasks and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
