"""Corpus preparation for language-model training, as Spark jobs over document tables.

Functions that run inside Python workers are shipped by value, so executors need numpy, pyarrow
and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
