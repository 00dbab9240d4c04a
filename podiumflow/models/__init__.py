"""Models that estimate ratings, strengths and medal probabilities from features."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in tasks are shipped with the job. Executors
# then need only NumPy and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
