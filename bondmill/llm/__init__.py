"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Spark handles partitioning, shuffles and aggregation; NumPy and Arrow process each batch of rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
