"""Operators that prepare text, chat, page and embedding tables for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the code they use, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
