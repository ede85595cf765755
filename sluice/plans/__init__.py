"""End-to-end jobs and named queries over a folder of Parquet tables.

Every query function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a DataFrame.  Functions that write take their
output location from the session's shared folder.
"""
