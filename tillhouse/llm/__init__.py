"""Text preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a string ``text``.
Extra columns are ignored or passed through, and output columns overwrite input columns of the same name.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
