"""hourcast: Spark-native ingest, cleaning, merging and reporting of hourly forecast series.

The library is a set of plain ``DataFrame -> DataFrame`` functions grouped by stage:

* ``hourcast.sources``    reading tables, building requests, fetching, parsing, backups, JDBC
* ``hourcast.operators``  cleaning, de-duplication, merging (upsert) and analytical reports
* ``hourcast.functions``  column expressions shared by all stages (exact decimals, labels, zones)
* ``hourcast.plans``      whole runs composed from the stages (the ETL run and its summary)
* ``hourcast.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
