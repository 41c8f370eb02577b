"""Preparation of text corpora for language-model training.

Each module holds one operator, which takes and returns DataFrames, and the
query that applies it to a folder of tables.  Functions of this package that
run in Python workers are shipped by value, so the workers need not have the
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
