"""plans layer of wicketry.  Pickled by value, so executors need no installed copy."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
