"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and metadata) and
the thin query that applies it to a whole folder of tables.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
