"""Spark jobs for spacecraft telemetry and telescope data products.

The package is organised by role:

* ``sources``   - readers and writers at the edges (Parquet tables, FITS, packets, XML).
* ``functions`` - column-expression builders (sample values, calendars, name parsing).
* ``operators`` - DataFrame-to-DataFrame jobs (telemetry selection, enrichment, images...).
* ``plans``     - named, parameterised jobs over a folder of tables, one per report.
* ``streaming`` - Structured Streaming jobs over arriving files and lines.
"""

__all__ = ["session"]
