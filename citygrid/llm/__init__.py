"""Operators that turn crawled documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
