"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with the job, so the
# workers do not need this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
