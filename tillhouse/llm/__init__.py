"""LLM training data preparation: filtering, deduplication, tokenization and sequence packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
