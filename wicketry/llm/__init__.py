"""Training-data operators: deduplication, filtering, labelling, counting,
packing and formatting of text corpora.

Each module holds one operator and a short entry function that applies it to
the tables of one folder.  Documents are rows with an integer ``doc_id`` and a
``text``; every operator reads whole texts and takes a null text as an empty
one.  The package is pickled by value, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
