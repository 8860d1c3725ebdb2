"""Spark jobs for a service that classifies surface images as cracked or intact."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in tasks by value, so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
