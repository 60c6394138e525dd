"""Operators that prepare text corpora for training language models.

Python functions of this package travel to the executors with the tasks that
use them, so it needs no installation there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
