"""Operations on text corpora for preparing training data.

Every operator takes and returns DataFrames.  Texts are read whole, missing
texts count as empty, and results never depend on how the rows are spread
over partitions.

Functions of this package travel to the executors by value, so the package
needs to be installed on the driver only; the libraries it imports are needed
on both.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
