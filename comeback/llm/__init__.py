"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. The operators take DataFrames; ``jobs`` applies
them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
