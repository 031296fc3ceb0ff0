"""Named jobs: each reads a data folder's tables and runs one report or load.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Jobs
with a precise result carry a DuckDB statement of that result beside
them (``*_SQL``), written over the same tables under their own names; the
tests compare the two.
"""
