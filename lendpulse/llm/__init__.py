"""Prepare text and embeddings for language-model training: filtering, deduplication, search and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
