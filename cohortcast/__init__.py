"""cohortcast: cohort revenue analytics on Spark.

Learns how revenue grows between a customer's first month and first three
months in every (country, age group, gender) segment, projects each user's
three-month revenue from the most specific reliable segment, gates each batch
with distributed data-quality checks, and stores results idempotently in batch
or incrementally with Structured Streaming.

Layout:

* ``sources``   -- declared schemas, typed readers, versioned tables, exports.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end reports and jobs, and the folder-level catalog.
* ``streaming`` -- incremental refreshes over file streams.
"""

from cohortcast.settings import Params

__all__ = ["Params"]
__version__ = "0.1.0"
