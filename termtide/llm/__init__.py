"""Operators that prepare a corpus for training language models.

They take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in termtide
depends on this package.
"""

from pyspark import cloudpickle

import termtide

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(termtide)
