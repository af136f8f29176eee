"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their job, so the package need not be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
