"""Text corpus preprocessing for language model training.

Operators take DataFrames with a `text` column, plus a `doc_id` column for cross-row operations.
Unless documented otherwise, they return one row per input row, preserve all input columns, and
overwrite any input column with the same name as an output column. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
