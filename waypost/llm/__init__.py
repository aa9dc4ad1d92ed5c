"""LLM training data preparation: quality filtering, deduplication, tokenization, packing, sharding and search.

The rest of the library runs no Python on executors, so it is not installed there. This package is therefore pickled
by value to ship its code with each task.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
