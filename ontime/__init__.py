"""Incremental flight punctuality analytics on Apache Spark.

The package reads raw flight deliveries and two reference lists (airlines and
airports), selects and cleans the flights that are newer than a stored
high-water mark, folds their counts into six additive state tables and
publishes seven punctuality reports as one consistent snapshot.

Sub-packages:

* ``functions`` - column expressions: flight dates, punctuality predicates,
  positive parts and percentage shares.
* ``operators`` - DataFrame operators that work on any table: ranking, top-N
  (global and per group), lookups, additive state merges.
* ``sources`` - typed CSV scans and sinks, the versioned snapshot store and
  the run log.
* ``plans`` - the flight-specific plans: selection, cleaning, states, reports,
  data checks and the refresh job.
* ``streaming`` - Structured Streaming versions of the state maintenance.
* ``catalog`` - ready-to-run jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
