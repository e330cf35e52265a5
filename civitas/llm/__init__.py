"""Preparing text corpora for language-model training.

Every module holds one operator over a table of documents: what it does, the
method, and what it returns for nulls, empty texts and repeated rows.
``civitas.llm.jobs`` applies the operators to landed tables.
"""

import sys

from pyspark import cloudpickle

# Tasks receive these modules' functions by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
