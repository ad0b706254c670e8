"""Operators that prepare a text corpus for training language models.

Document operators read the columns ``doc_id`` (an integer) and ``text``, and ignore all others
unless a parameter names them, so input columns cannot collide with intermediate columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
