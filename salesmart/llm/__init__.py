"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Every operator takes a DataFrame with the columns `doc_id` and `text` (others are ignored or carried
along, as its docstring says) and returns a DataFrame. Code that runs in executor Python workers
is shipped with the task, so workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
