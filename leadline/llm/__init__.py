"""Text corpus preprocessing for language model training.

Each module implements one operator that takes DataFrames and returns a DataFrame. `queries` applies
the operators to the tables in a folder, and `stages` wraps five of them as pipeline stages. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
