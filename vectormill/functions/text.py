"""SQL expression builders for parsing and formatting text lines. Inputs and outputs are SQL strings.

A valid number is an ASCII decimal with an optional sign, decimal point and exponent. Spark's cast
also accepts hex, type suffixes and control characters, so the text is first checked against the
allowed characters. That check plus the cast is much cheaper than a regex for the full grammar.
"""

from __future__ import annotations

NUMBER_CHARACTERS = "-+.0123456789eE"
PADDING = " \t"

# Cluster assignment format: (cluster,([v1,v2,...],1)). The trailing 1 is a constant.
ASSIGNMENT_PATTERN = rf"^\([0-9]{{1,9}},\(\[([{NUMBER_CHARACTERS},]*)\],1\)\)\z"


def leading_fields(line: str, width: int) -> str:
    """Split a line into its first `width` comma-separated fields plus any unsplit remainder."""
    return f"split({line}, ',', {width + 1})"


def field_count(line: str) -> str:
    """Count the comma-separated fields, ignoring trailing empty fields."""
    trimmed = _trim_trailing_fields(line)
    return f"if({trimmed} = '', 0, size(split({trimmed}, ',')))"


def after_first_field(line: str) -> str:
    """Return the text after the first comma, or null if there is no comma."""
    return f"get({leading_fields(line, 1)}, 1)"


def field_numbers(line: str, fields: str, width: int) -> str:
    """Parse a line's `leading_fields` into an array of doubles.

    The result is null if the line has the wrong field count or contains disallowed characters.
    Any other non-numeric field becomes a null element. Trailing empty fields are not counted.
    """
    extra_fields = _trim_trailing_fields(f"get({fields}, {width})")
    return f"""try_cast(CASE
        WHEN {line} RLIKE '[^{NUMBER_CHARACTERS},{PADDING}]' THEN NULL
        WHEN size({fields}) = {width} THEN {fields}
        WHEN {extra_fields} = '' THEN slice({fields}, 1, {width})
    END AS array<double>)"""


def field_errors(line: str, width: int, skip: int) -> dict[str, str]:
    """Build the error columns for a malformed line. The first `skip` fields may be non-numeric."""
    n_fields = field_count(line)
    is_number = (
        f"NOT field RLIKE '[^{NUMBER_CHARACTERS}{PADDING}]'"
        " AND coalesce(abs(try_cast(field AS double)) < double('inf'), false)"
    )
    checks = f"transform({leading_fields(line, width)}, (field, i) -> i < {skip} OR {is_number})"
    reason = f"CASE {n_fields} WHEN 0 THEN 'blank' WHEN {width} THEN 'number' ELSE 'width' END"
    bad_field = (
        f"if({n_fields} = {width}, int(array_position({checks}, false) - 1), NULL)"
    )
    return {"n_fields": n_fields, "reason": reason, "bad_field": bad_field}


def class_label(number: str) -> str:
    """Truncate a finite double toward zero and clamp it to the int range."""
    limit = f"CASE WHEN {number} < 0 THEN int({-(2**31)}) WHEN {number} > 0 THEN {2**31 - 1} END"
    return f"coalesce(try_cast({number} AS int), {limit})"


def format_assignment(cluster_id: str, features: str) -> str:
    """Format a cluster assignment as text. All doubles round-trip exactly."""
    values = f"concat_ws(',', cast({features} AS array<string>))"
    return f"concat('(', string({cluster_id}), ',([', {values}, '],1))')"


def parse_assignment_vector(line: str) -> str:
    """Parse the vector from an assignment line. Non-numeric values become null elements."""
    values = f"split(regexp_extract({line}, r'{ASSIGNMENT_PATTERN}', 1), ',')"
    return f"try_cast({values} AS array<double>)"


def parse_assignment_cluster(line: str) -> str:
    """Parse the cluster ID from a well-formed assignment line."""
    return f"int(substr(substring_index({line}, ',', 1), 2))"


def assignment_errors(line: str, dim: int) -> dict[str, str]:
    """Build the error columns for a malformed assignment line."""
    reason = f"""CASE
        WHEN btrim({line}, '{PADDING}') = '' THEN 'blank'
        WHEN NOT {line} RLIKE r'{ASSIGNMENT_PATTERN}' THEN 'syntax'
        WHEN size({parse_assignment_vector(line)}) <> {dim} THEN 'width'
        ELSE 'number'
    END"""
    return {"reason": reason}


def _trim_trailing_fields(text: str) -> str:
    return f"trim(TRAILING ',{PADDING}' FROM {text})"
