"""Operators that turn web pages, documents and chat logs into training data for language models.

The rest of the library does not depend on this package. All operators follow the same conventions:
null text is treated as an empty string, IDs may be duplicated or missing, and output columns
overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
