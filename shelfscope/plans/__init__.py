"""Named queries: functions of `(spark, data_dir)` that apply the library to a dataset folder.

Queries that can be expressed in plain SQL have an equivalent definition in `sql/<name>.sql`.
"""
