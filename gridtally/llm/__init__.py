"""Operators that prepare a text corpus for training language models.

Each module implements one operator as DataFrame functions; ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
