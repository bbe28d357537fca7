"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Other columns may have any
names: an operator that adds columns overwrites those of the same name and preserves the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
