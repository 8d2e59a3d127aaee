"""Runnable jobs over a folder of tables: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one ``<table>.parquet`` per input table. Jobs that store tables write them
into a fresh folder under the session's checkpoint directory and return what they stored.
"""
