"""LLM training data preparation: filtering, deduplication, scanning, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Each row is a separate document, even if its id is null or duplicated.
- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- Added columns overwrite existing columns of the same name; all other columns are preserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
