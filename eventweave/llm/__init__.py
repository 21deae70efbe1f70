"""Preparation of text corpora for training language models.

Functions of this package travel to executors by value, so executors need its
third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
