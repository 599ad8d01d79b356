"""Corpus preparation for language model training: extraction, archiving, search, filtering, deduplication, mixing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need numpy and pyarrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
