"""Spend-based account segmentation as Spark jobs.

``sources`` reads and writes tables, ``functions`` holds column expressions and the array routines
that run inside tasks, ``operators`` turns DataFrames into DataFrames or small models, ``plans``
composes operators into batch jobs, and ``streaming`` updates results from the feeds.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
