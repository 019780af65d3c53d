"""Road-accident analytics on Spark: from raw party records to reports, maps and fatality models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
