"""Operators that turn a large collection of documents into training data for language models.

See ``README.md`` in this directory for the list of operators and the guarantees they share.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
