"""Prepare web pages, documents and embeddings for language-model training.

Each operator is a function on DataFrames or columns; :mod:`tillproof.llm.queries` binds them to a
folder of tables. An operator reads only its specified input columns. Other columns may have any
name: they are passed through or dropped, or overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
