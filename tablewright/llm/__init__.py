"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel to the executors with their code, so a job
# needs no copy of this package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
