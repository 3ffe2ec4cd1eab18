"""pairforge: Spark-native building blocks for instruction-tuning datasets.

Seed prompts are expanded into few-shot requests, answered by a pluggable
teacher model, filtered by length and refusal rules, deduplicated exactly and
by embedding similarity, committed to an append-only pair store, and exported
as chat-format train and validation splits.  Every step is a DataFrame
operator, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package are shipped to executors by value, so
# worker processes need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
