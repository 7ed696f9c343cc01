"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and the query that
runs it over the ``documents`` table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so a cluster needs no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
