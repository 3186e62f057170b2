"""SQL equivalents of the loading queries."""

from vectormill.queries import inputs_sql as sql


def _select_rejected_lines(table: str, expected_fields: int, skip_fields: int) -> str:
    return f"""
SELECT '{table}' AS dataset, id, file_path, line_no, len(fields)::INT AS n_fields,
    CASE n_fields WHEN 0 THEN 'blank' WHEN {expected_fields} THEN 'number' ELSE 'width' END AS reason,
    if(n_fields = {expected_fields}, t.bad_field, NULL)::INT AS bad_field
FROM {sql.with_fields(table, skip_fields)} t WHERE len(fields) <> {expected_fields} OR t.bad_field IS NOT NULL"""


READ_POINTS = f"SELECT * FROM {sql.FORMS}"

READ_LABELED = f"SELECT * FROM {sql.LABELED_TEXT}"

READ_ASSIGNMENTS = f"SELECT id, cluster_no, features FROM {sql.ARCHIVE}"

REJECTED_LINES = f"{_select_rejected_lines('point_lines', 49, 1)} UNION ALL {_select_rejected_lines('labeled_lines', 19, 0)}"

WRITE_BINNED = f"""
SELECT id, if(id % 5 = 0, 'test', 'train') AS folder, label, bins
FROM {sql.with_bins(sql.LABELED, "bin_edges")}"""

READ_BINNED = f"SELECT id, folder, label, bins FROM {sql.VALID_BINNED}"
