"""Preparing documents, conversations and embeddings for training language models.

Each module holds one operator. Functions that run in Python workers are shipped by
value, so executors need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
