"""Operators that turn raw pages and documents into training data for language models.

Nothing else in crankline imports this package. Its code is pickled by value and shipped with each task,
so executors need the third-party dependencies but do not need crankline installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
