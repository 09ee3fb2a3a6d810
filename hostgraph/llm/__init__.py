"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator on DataFrames; :mod:`hostgraph.llm.queries` applies
them to whole tables.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Task-side functions travel to the executors by value, so these need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
