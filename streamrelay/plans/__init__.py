"""End-to-end plans: the two jobs, their variants and their reports.

Functions named after a job take ``(spark, tables_dir)``: ``tables_dir`` is a
folder holding one Parquet table per input (``click_records.parquet``,
``trigger_records.parquet``, ``consumer_offsets.parquet``,
``dedup_snapshot.parquet``, ``alert_snapshot.parquet``).
"""
