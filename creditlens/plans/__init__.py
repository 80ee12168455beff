"""Jobs: each reads the input tables from a folder and returns (and where stated, writes) a table.

Every job takes ``(spark, data_dir)`` first; ``data_dir`` holds one Parquet
file per input table.
"""
