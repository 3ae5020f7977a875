"""Preparing web text for language-model training: filters, near-copies, personal data, tokens, packing.

Each module holds one operator that takes DataFrames and returns DataFrames (or
a Column); ``queries`` applies them to the ``documents``, ``pages`` and
``embeddings`` tables of a folder.
"""

from pyspark import cloudpickle

import shoplane

# Functions that run in Python workers carry their code along, so workers need not have this package.
cloudpickle.register_pickle_by_value(shoplane)
