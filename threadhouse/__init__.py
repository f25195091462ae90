"""threadhouse: a Spark-native warehouse for discussion-forum archives.

Monthly dumps of posts ("submissions") and comments are parsed, cleaned into a
star schema (two facts, two dimensions), kept current by repeatable monthly or
streaming loads, and summarised into per-community reports.

Layout:

* ``functions``  column expressions (time conversion, ids, record rules)
* ``sources``    readers for record tables, raw JSON lines and compressed archives
* ``sinks``      Parquet, clustered and JDBC writers
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming versions of the loads and live reports
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
