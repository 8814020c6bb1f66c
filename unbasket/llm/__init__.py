"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

An operator that *adds* columns preserves every input row and column, overwriting columns with the same names.
All other operators read only the columns listed in their docstrings.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
