"""Text preprocessing for language model training: filtering, deduplication, scrubbing, scoring and tokenization.

Unless documented otherwise, an operator reads the ``doc_id`` and ``text`` columns, treats null text as empty, and
returns one row per input row, including duplicates. Other columns pass through unchanged, but an output column
replaces any input column with the same name. Texts are always read whole, so task memory scales with the longest
text rather than the partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
