"""Operators for preparing text corpora as training data for language models.

Nothing else in the library imports this subpackage. Each module holds one
operator with a general interface; ``queries`` applies them to the shared
``documents`` and ``pages`` tables.
"""

import sys

from pyspark import cloudpickle

# Python functions travel with their tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
