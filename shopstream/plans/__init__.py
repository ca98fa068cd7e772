"""Queries of the shop: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``click_records.parquet``,
``cart_events.parquet`` and so on).
"""
