"""Text preprocessing for language-model training: filtering, deduplication, tokenisation and sharding.

Operators take a DataFrame with `doc_id` and `text`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
