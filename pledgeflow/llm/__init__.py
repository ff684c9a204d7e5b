"""Operators that prepare a text corpus for training language models.

Each module holds one operator working on a table of documents (or embeddings):
benchmark decontamination, token files, quality scoring, nearest neighbours, removal
of repeated passages, source mixing, secret scanning, SimHash near-duplicates,
sharding, language identification, audits of text filters, a language model and whitening.
``jobs`` reads the tables of a data folder and applies them with production parameters.

Functions that run inside Python workers are shipped by value, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
