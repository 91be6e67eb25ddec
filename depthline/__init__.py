"""Level-2 market-depth analytics on Spark: ticks, rollups and live views from order books."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used inside tasks are serialized with them, and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
