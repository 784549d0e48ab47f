"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames; ``queries`` applies them
to a folder of tables.  Python that runs inside tasks is pickled by value, so
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
