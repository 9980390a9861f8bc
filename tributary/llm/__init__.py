"""Operators that prepare text corpora for language-model training.

Task functions of this package are sent to the executors by value, so a
cluster's workers need the third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
