"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside tasks are sent to the executors with the job, so
executors need numpy and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
