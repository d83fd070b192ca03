"""Text corpus preprocessing for language model training. See ``README.md`` in this directory for an overview.

The rest of daycast does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so daycast does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
