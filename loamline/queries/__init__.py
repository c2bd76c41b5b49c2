"""Predefined jobs over a folder of tables, each a function taking ``(spark, data_dir)``.

Tables are stored at ``<data_dir>/<name>.parquet`` and listed in the README. Jobs that write output
use a new folder under the shared checkpoint folder, then read the output back and return it. Each
module has a ``<module>_sql`` counterpart with reference DuckDB SQL that the tests compare against.
"""
