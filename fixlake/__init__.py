"""Load raw FIX logs from multiple exchanges into parsed and quarantine tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors don't need fixlake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
