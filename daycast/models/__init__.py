"""Gradient-boosted tree classifiers: distributed or per-series training, and scoring.

Spark ML's ``GBTClassifier`` rejects missing values and cannot fit thousands of models in parallel. This trainer
learns a default split direction for missing values, and fits all horizons, quarters or sites at once.
"""

import sys

from pyspark import cloudpickle

# This code runs in Python workers. Pickle it by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
