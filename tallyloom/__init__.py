"""Text processing, batch model calls and tool-using agents as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run in Python workers are serialized with their
# tasks, and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
