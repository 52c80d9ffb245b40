"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with a ``text`` column and, for operators that compare documents, an integer
``doc_id``. All operators treat null text as empty and decode invalid UTF-8 bytes as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
