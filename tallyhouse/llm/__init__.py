"""Corpus preparation for LLM training: filtering, deduplication, source mixing and tokenization.

Spark handles partitioning and shuffling; NumPy and Arrow process the data in bounded-size batches.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
