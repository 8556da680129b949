"""Text preparation for language model training: filtering, deduplication, scoring and mixing.

Each module implements one operator, a DataFrame transformation. `queries` applies them to a
directory of tables, and `common` contains shared utilities. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
