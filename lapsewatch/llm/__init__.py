"""Text corpus preparation for language model training: filtering, deduplication, mixing and storage.

Operators take and return DataFrames. Extra input columns are passed through regardless of name, unless the name
matches a documented output column, in which case the output overwrites it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
