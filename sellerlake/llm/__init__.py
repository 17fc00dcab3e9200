"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignores
all other columns regardless of name. Null text is treated as an empty string, and empty input
produces an empty result. Each operator documents how it handles null and duplicate IDs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
