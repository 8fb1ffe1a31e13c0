"""Forecasting models for conversions, tickets and days.

A fitted model consists of a few flat arrays and a method that scores an Arrow batch. Models are fitted and applied in
bulk, keyed by cluster, so neither the number of Spark jobs nor the query plan size grows with the number of clusters.
"""

import sys

from pyspark import cloudpickle

# Pickle models and task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
