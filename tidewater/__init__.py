"""tidewater: change-data-capture lakes and document retrieval as Spark jobs.

The package is a set of ``DataFrame -> DataFrame`` operators shared by batch
and Structured Streaming jobs:

* ``sources``   -- broker records, table exports, document files.
* ``functions`` -- column expressions (byte decoding, epoch conversions,
  export-text parsing).
* ``operators`` -- change-envelope decoding, keyed merges, the Parquet lake
  table, constraint audits, capture (snapshots and diffs) and retrieval.
* ``streaming`` -- the streaming jobs built on the same operators.
* ``plans``     -- complete named jobs over a folder of tables.
"""

__all__ = ["session"]
