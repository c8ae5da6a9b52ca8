"""Find the existing answer that resolves a newly asked forum question."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
