"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer id and text, by default ``doc_id`` and ``text``. In all operators:

- Null text is treated as an empty string, and text is never truncated.
- Every row is treated as a document, even if its id is null or duplicated.
- Output columns overwrite input columns of the same name. No other names are reserved.
- Empty input produces an empty result with the usual schema.
- Intermediate results are stored as tables under ``spark.checkpoint.dir`` and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
