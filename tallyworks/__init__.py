"""An election results warehouse on Apache Spark.

Result archives are landed, loaded into a raw table, staged, and aggregated into national, state and
municipal marts. The package also provides data quality checks, incremental refreshes, streaming
jobs and analytics on the results.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
