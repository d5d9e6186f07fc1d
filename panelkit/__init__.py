"""Spark jobs that turn daily files of cumulative case counts into panels, feeds and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run in Python tasks by value, so the package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
