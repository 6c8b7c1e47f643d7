"""Preparation of text corpora for language-model training: cleaning, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, which then don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
