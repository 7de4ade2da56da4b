"""tidemark: Spark-native analytics for a music-streaming service and a small retailer.

The library turns raw business exports into clean tables and reports:

* ``sources``   – readers for CSV, caret-separated CSV, JSON arrays, XML and XLSX workbooks,
                  plus Parquet landing tables, each keeping the source's row order.
* ``functions`` – column expressions for cleaning text, keys, numbers and timestamps.
* ``operators`` – reusable DataFrame operators (global buckets, graph labelling,
                  look-alike matching, Holt-Winters smoothing, sketches).
* ``plans``     – the jobs: music reports, retail cleaning with an issue log, the star-schema
                  load, retail reports, entity resolution and forecasting.
* ``streaming`` – Structured Streaming versions of the incremental jobs.

Every public function takes and returns Spark DataFrames (or writes them); nothing is
collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
