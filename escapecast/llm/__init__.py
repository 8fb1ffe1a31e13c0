"""Operators that turn a text corpus into training data: archive, clean, deduplicate, mix, shard and pack it."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
