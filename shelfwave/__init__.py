"""Daily retail demand on Spark: cleaning, features, next-day forecasts and shock detection."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that Python worker code is serialized with each task. Executors
# then need only the package's dependencies, and always run the same version as the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
