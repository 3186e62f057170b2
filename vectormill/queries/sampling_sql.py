"""SQL equivalents of the row indexing and train/test split queries."""

from vectormill.queries import inputs_sql as sql

WITH_ROW_INDEX = """
SELECT id, sensor, row_number() OVER (ORDER BY sensor NULLS FIRST, id) - 1 AS row_pos
FROM point_vectors"""

HOLDOUT_SPLIT = """
SELECT id, label, row_number() OVER (ORDER BY id) - 1 AS row_pos,
    if(row_pos % 5 = 0, 'test', 'train') AS side
FROM labeled_vectors"""

HOLDOUT_SPLIT_JOB = f"SELECT id, line_pos, folder AS side, line FROM {sql.SPLIT_LINES}"
