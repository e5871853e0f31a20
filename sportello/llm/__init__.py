"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text`` column. Each operator reads only its documented columns, so other columns may have
any name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
