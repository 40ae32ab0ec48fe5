"""Text preparation for language model training: filtering, deduplication, search, mixing and packing.

Document operators read `doc_id`, `text` and any additional columns they document. Other columns
do not affect them. Null text is treated as empty, and words are delimited by
ASCII whitespace. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
