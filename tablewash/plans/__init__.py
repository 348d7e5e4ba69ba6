"""End-to-end jobs.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``<data_dir>/<table>.parquet``) plus its own parameters, and returns a lazy
DataFrame.  Jobs that write (the target table, quarantine tables) do the
write and return the written table read back.
"""
