"""Text corpus preparation for language model training: cleaning, deduplication, mixing and sharding.

Unless an operator states otherwise, documents are rows with ``doc_id`` and ``text`` columns. Extra
columns may have any name; operators that return whole rows preserve them, and the others ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
