"""Structured Streaming jobs that incrementally compute the same results as the batch operators."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
