"""Carbon-intensity and generation-mix loading, reporting and forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
