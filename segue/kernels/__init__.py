"""Small Arrow and NumPy helpers that run inside tasks, on rows that Spark has grouped or partitioned.

They import nothing from the rest of the package and are pickled by value with the task, so the
package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
