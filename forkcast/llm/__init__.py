"""Preparing text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions defined here travel to the executors by value, so the package
# need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
