"""Anomaly detection for fleets of industrial temperature sensors, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the NumPy code with each task, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
