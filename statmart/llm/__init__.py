"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` column
and returns every row with result columns added. Null text is treated as an empty string. Other columns pass through,
unless overwritten by a result column of the same name. Empty input produces empty output.
"""

from pyspark import cloudpickle

import statmart

# Pickle the package by value so that its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(statmart)
