"""Preparation of language-model training data: extraction, deduplication,
scoring, filtering, mixing, formatting and tokenisation of text tables."""

import sys

from pyspark import cloudpickle

# Ship the package's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
