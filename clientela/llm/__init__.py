"""Prepare a text corpus for language-model training: archive, filter, deduplicate and tokenize.

Nothing else in the library imports this package. Its task code is pickled by value and shipped
with each job, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
