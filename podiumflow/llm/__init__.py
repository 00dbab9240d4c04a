"""Corpus preparation for language-model training: cleaning, mixing, tokenising and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's executor-side functions by value, so that executors only need the
# third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
