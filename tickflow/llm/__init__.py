"""Operators for preparing language-model training text: counting, cleaning, comparing and scoring documents.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and returns one
with results per document (or per pair). ``jobs`` applies each of them to the
tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package along, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
