"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators read the ``doc_id`` and ``text``
columns and treat null text as empty. Other columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
