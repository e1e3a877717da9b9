"""Company, filing and market-price analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's UDFs by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
