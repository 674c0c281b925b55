"""tidewater: turn raw, nested device-event data into clean analytic tables on Apache Spark.

The library is organised by the kind of work:

* ``sources``   -- reading landed JSON (lines and whole documents), named tables, synthetic data.
* ``functions`` -- column expressions: normalisers, text cleaning, arithmetic, UTC time helpers.
* ``operators`` -- DataFrame -> DataFrame transforms: quality rules, refinement stages,
  deduplication, merges, reconciliation, profiles, device analytics, sketches.
* ``plans``     -- multi-step jobs: the bronze/silver/gold refresh and the entry points that
  read the raw tables and write their results.
* ``streaming`` -- Structured Streaming versions of ingest, refinement and stateful reports.

Everything is expressed with DataFrames and Spark SQL so that Catalyst plans and distributes it.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's code with any Python function Spark sends to executors (pandas UDFs
    # and their helpers), so executors need not have the package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
