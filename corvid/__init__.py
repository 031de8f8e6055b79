"""corvid: batch analytics on Spark DataFrames.

Flight-delay preparation and regression, page-count and book-text analytics,
contact-record cleaning, clustering and the file and database connectors that
feed them, all expressed as Spark SQL / DataFrame / MLlib plans.

Subpackages
-----------
sources    readers and writers (CSV, JSON, Parquet, text, JDBC) and table schemas
functions  column expressions: numeric casts, tokenizers, time parsing, hashing
operators  DataFrame -> DataFrame building blocks: profiling, statistics,
           ranking, joins, cleaning, features and models
plans      whole queries over a folder of tables, one function per query
streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
