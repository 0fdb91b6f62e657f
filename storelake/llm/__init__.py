"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- They process the full text and return one row per input row, including duplicates, unless
  documented otherwise. Empty input produces an empty result.
- An output column replaces any input column of the same name.
- Intermediate results are written as Parquet to the session's shared directory, so they survive
  executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
