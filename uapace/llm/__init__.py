"""Operators for preparing language-model training data, and the queries that apply them."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job: nothing to install there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
