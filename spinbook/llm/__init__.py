"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, each operator returns its input
rows with result columns added. These overwrite input columns of the same name, and all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
