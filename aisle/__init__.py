"""aisle: grocery catalog ETL and product search as Spark DataFrame jobs.

Captured retailer listings become validated, deduplicated products; detail
responses and product pages add nutrition, allergens and ingredients; the
conformed catalog answers accent-insensitive searches with filters, facets,
sorting and paging.  Every operator is a ``DataFrame -> DataFrame`` function.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# The few pandas UDFs of the package are shipped to executors by value, so
# the workers can run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
