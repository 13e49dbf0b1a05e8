"""Operators that turn a crawled document corpus into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions and models of these modules travel to the executors whole, so that the library needs no
# installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
