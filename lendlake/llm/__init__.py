"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- operators return one row per input row, so duplicates are preserved and empty input produces
  empty output;
- null text is treated as an empty string, and ids may be null or duplicated;
- texts are never truncated;
- other columns pass through, but are overwritten by output columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
