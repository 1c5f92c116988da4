"""Operators that turn crawled pages and documents into training data for language models.

Documents are DataFrames with `doc_id` (bigint) and `text`; pages have `page_id`, `url` and `html`. Inputs may be
empty or contain nulls and duplicate rows. Extra columns may have any name: an operator that adds columns overwrites
existing ones with the same name and passes the rest through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
