"""Training data preparation for language models: extraction, filtering, deduplication, scoring and tokenization.

README.md in this folder describes the operators. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
