"""Store and analyse the ranking history of a tennis tour with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value the few helpers that run inside tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
