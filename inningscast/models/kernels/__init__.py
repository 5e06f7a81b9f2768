"""NumPy kernels that run inside Spark tasks on inputs of bounded size.

These modules are pickled by value, so executors do not need the package installed. They must
therefore not import from the package, except from other kernel modules.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
