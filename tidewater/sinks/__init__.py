"""Sinks: topics, document collections, keyed tables and archives, each a
folder of Parquet files on shared storage written with Spark's writers."""
