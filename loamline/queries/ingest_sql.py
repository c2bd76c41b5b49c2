"""Reference DuckDB SQL for the contents of the store after a sequence of daily runs.

SQL cannot decode the archived files, so the query reads a table ``ingested`` that has the columns
of ``readings`` plus ``batch``, the number of the run that accepted each row.
"""

from loamline.queries.inputs_sql import PIPELINE_CTES

STORE_AFTER_RUNS = f"""
WITH delivered AS (SELECT *, 1 AS feed_no FROM ingested), {PIPELINE_CTES}
SELECT * EXCLUDE (batch, feed_no), batch AS run_no FROM merged
"""
