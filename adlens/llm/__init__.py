"""Text corpus preparation for language model training. Nothing else in adlens depends on this."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
