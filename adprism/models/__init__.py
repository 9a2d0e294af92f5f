"""Models fitted on the full dataset in distributed passes. Only model-sized statistics are collected to the driver."""

from pyspark import cloudpickle

import adprism

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(adprism)
