"""Text preprocessing for language model training: filtering, deduplication, scoring, search, tokenization and packing.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import adprism

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(adprism)
