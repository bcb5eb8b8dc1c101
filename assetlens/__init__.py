"""Document and asset analytics on Apache Spark.

The library turns landed documents and operational tables into analytics-ready
data: certification reports are parsed and reduced to typed fields, joined with
asset, facility, work-order and contract records to derive compliance status,
maintenance cost and risk, and exposed through a metric model. Library documents
are cut into quality-checked chunks, kept in a vector index and searched.

Layout:

* ``functions`` - Column -> Column helpers (status rules, JSON decoding, vectors).
* ``operators`` - DataFrame -> DataFrame transformations, batch and streaming.
* ``sources``   - table readers, file listings, loaders and sinks.
* ``streaming`` - incremental ingest, triggered refresh runs and index sync.
* ``plans``     - named jobs of ``(spark, tables_dir)`` and the metric model.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs of this package travel with each task by value, so executors run
# them without the package being installed on their hosts.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
