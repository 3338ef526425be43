"""Operators that turn a raw text corpus into training data for language models.

An operator that adds columns replaces any input column of the same name and passes the others
through. Null text is treated as an empty string, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
