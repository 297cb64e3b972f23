"""Text preprocessing for language-model training: formatting, filtering, deduplication, archives and tokenisation.

Unless documented otherwise, operators preserve all input rows and columns and append their output columns. An
output column replaces any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
