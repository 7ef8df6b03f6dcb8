"""Compare treatment responders with non-responders across gene-expression studies, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's UDFs by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
