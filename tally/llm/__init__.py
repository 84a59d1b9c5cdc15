"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Ship this package's code with the functions that use it, so the Python
# workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
