"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction and packing.

Operators take and return DataFrames. ``oreline.llm.queries`` applies each one to a directory of Parquet datasets.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
