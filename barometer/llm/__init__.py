"""Operators for preparing text corpora: filtering, fingerprints, packing, search and scoring.

Functions of this package travel to the executors by value, so only the Spark driver needs the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
