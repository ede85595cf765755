"""sluice: tweet routing and word counting as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - declared-schema readers for the message archive, text
  files and lines.
* ``functions`` - Column expressions: strict tweet field extraction,
  Unicode word tokens, UTC time rendering and time buckets.
* ``operators`` - DataFrame -> DataFrame steps: validation and routing,
  word counts, windows and lateness, multiset checks, sketches, labels.
* ``sinks``     - text files, per-window files and schema-checked tables.
* ``plans``     - end-to-end batch jobs and named queries over a folder of
  Parquet tables.
* ``streaming`` - Structured Streaming versions of the router and counts.
"""

__version__ = "0.1.0"
