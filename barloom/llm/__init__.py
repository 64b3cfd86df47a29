"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and archiving.

No other part of the library imports this package. Its task code is pickled by value, so executors need NumPy,
PyArrow, pandas, xxhash and tokenizers installed, but not Barloom itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
