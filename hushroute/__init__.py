"""Route analytics on Spark for movement data collected under local differential privacy."""

import sys

from pyspark import cloudpickle

from hushroute.settings import Mechanism, StopRule
from hushroute.zones import Zones

__all__ = ["Mechanism", "StopRule", "Zones"]

# Pickle the few helpers that run inside tasks by value, so executors need NumPy and
# PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
