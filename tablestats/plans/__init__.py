"""The named analyses over the flight tables.

Each analysis is a function of `(spark, data_dir)`, where `data_dir` holds the
tables as Parquet (`ontime`, `ontime_lines`, `airports`, `carriers`), and
returns a DataFrame. Analyses that write files put them in a new folder under
the session's checkpoint folder and return what they read back.
"""
