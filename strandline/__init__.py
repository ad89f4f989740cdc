"""Typed sequence tables on Spark: load, validate, store and analyse sequencing and annotation data."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow helpers by value so they ship with the tasks that use them. Executors then need
# only numpy and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
