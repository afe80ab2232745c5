"""Operators that prepare text and embedding collections for training language models.

Functions that run inside tasks travel to the executors with their code, so a
cluster needs the Python libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
