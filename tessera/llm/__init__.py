"""Preparation of language-model training data: screening, de-duplication and mixing of documents.

The functions that tasks run travel to the executors by value, so jobs also work where the
library is installed on the driver only.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
