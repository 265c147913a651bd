"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, they read `doc_id` (a long) and `text`, treat null text as empty and
ignore other columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
