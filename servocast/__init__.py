"""Forecasting and alerting on industrial robot telemetry, built on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that it ships with each job. Executors need NumPy, pandas and
# PyArrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
