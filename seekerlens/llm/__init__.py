"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Unless documented otherwise, an operator reads
``doc_id`` and ``text``, passes other columns through, and overwrites any existing column that has
the same name as one of its outputs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
