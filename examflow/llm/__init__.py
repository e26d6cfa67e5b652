"""Operators that turn raw text into training data: filtering, de-duplication, mixing, tokens and search.

Each operator module takes and returns DataFrames; ``jobs`` applies them to a folder of tables.
The functions that run inside tasks travel with the job, so executors need this package's
dependencies (numpy, pyarrow, xxhash) but not the package itself.
"""

import sys

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
