"""Implicit-feedback recommendation on Spark: from raw events to trained models and ranked recommendations."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
