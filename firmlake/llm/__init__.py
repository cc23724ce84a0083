"""Text preparation for LLM training: selection, deduplication, mixing, filtering and tokenisation.

Text operators read ``doc_id``, ``text`` and any other columns listed in their docstrings. All other columns are
ignored to avoid name collisions. Operators return one row per input row unless documented otherwise. ``doc_id`` may
have any orderable type. A word is a run of characters other than space and ASCII control characters 9 to 13.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
