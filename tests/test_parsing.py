import math
import re

import numpy as np
import pytest

from tests.building import write_lines
from tests.odd_tables import INVALID_NUMBERS, EDGE_CASE_NUMBERS
from vectormill import read_assignments, read_labeled, read_points
from vectormill.frames import local_table
from vectormill.queries.inputs_sql import DECIMAL
from vectormill.sources.lines import LINES_SCHEMA
from vectormill.sources.parsing import parse_assignments, parse_labeled, parse_points


def _make_lines(spark, lines):
    return local_table(
        spark, ((i, "a.csv", i, line) for i, line in enumerate(lines)), LINES_SCHEMA
    )


def test_labels_truncate_toward_zero_and_clamp(spark):
    raw_labels = [
        "1.0e+00",
        "-1.9",
        "0.9",
        "-0.9",
        "2147483647.9",
        "3e9",
        "-2147483649",
        "-1e300",
    ]
    df = parse_labeled(
        _make_lines(spark, [f"{label}, 2,3.5,," for label in raw_labels]), 2
    ).accepted()
    int_max = 2**31 - 1
    assert [row.label for row in sorted(df.collect())] == [
        1,
        -1,
        0,
        0,
        int_max,
        int_max,
        ~int_max,
        ~int_max,
    ]
    assert df.first().features == [2, 3.5]


def test_record_name_is_ignored(spark):
    lines_df = _make_lines(
        spark, ["row 7;x,1,2", ",1,2", "NaN,1,2 ,\t,", "1,2", "x,,2", "x"]
    )
    assert sorted(parse_points(lines_df, 2).accepted().collect()) == [
        (i, [1, 2]) for i in range(3)
    ]


def test_accepted_fields_are_exactly_the_finite_decimal_numbers(spark):
    # Fuzz with near-valid input: short random strings of numeric characters and a few others.
    rng = np.random.default_rng(1)
    alphabet = list("0123+-.eE \tdfx\r")
    fuzzed = ["".join(rng.choice(alphabet, n)) for n in rng.integers(1, 6, 4000)]
    fields = [
        *EDGE_CASE_NUMBERS,
        *INVALID_NUMBERS,
        "0.1" + "3" * 400,
        "4.9e-324",
        "1.8e308",
        *fuzzed,
    ]
    expected = {
        index: [float(field), 0.0]
        for index, field in enumerate(fields)
        if re.fullmatch(DECIMAL, field.strip(" \t")) and math.isfinite(float(field))
    }
    parsed = parse_points(
        _make_lines(spark, [f"name,{field},0" for field in fields]), 2
    )
    assert dict(parsed.accepted().collect()) == expected
    error_counts = (
        parsed.rejected().groupBy("n_fields", "reason", "bad_field").count().collect()
    )
    assert error_counts == [(3, "number", 1, len(fields) - len(expected))]


def test_rejected_lines_include_reason(spark):
    expected = {
        "": (0, "blank", None),
        " ,\t,": (0, "blank", None),
        "1;2;3": (1, "width", None),
        "1,2,3,,4,": (5, "width", None),
        "label,f0,f1": (3, "number", 0),
        "0,,2": (3, "number", 1),
        "0,1,1e999,,": (3, "number", 2),
    }
    rows = parse_labeled(_make_lines(spark, expected), 2).rejected().collect()
    assert {
        row.line: (row.n_fields, row.reason, row.bad_field) for row in rows
    } == expected


def test_rejected_assignments_include_reason(spark):
    expected = {
        " ": "blank",
        "(3,([1.0, 2.0],1))": "syntax",
        "(3,([1.0,2.0],2))": "syntax",
        "(3,([1.0],1))": "width",
        "(3,([1.0,1e999],1))": "number",
    }
    parsed = parse_assignments(
        _make_lines(spark, [*expected, "(03,([1.,1.0E-5],1))"]), 2
    )
    assert {row.line: row.reason for row in parsed.rejected().collect()} == expected
    assert parsed.accepted().collect() == [(5, 3, [1, 0.00001])]


@pytest.mark.parametrize(
    ("read", "line"),
    [
        (read_points, "a,{},2"),
        (read_labeled, "1,{},2"),
        (read_assignments, "(1,([{},2],1))"),
    ],
)
def test_text_readers_quarantine_or_raise_on_malformed_lines(
    spark, tmp_path, read, line
):
    write_lines(tmp_path / "in" / "b.txt", [line.format(2), "oops", line.format(4)])
    write_lines(tmp_path / "in" / "a.txt", [line.format(0), line.format(1)])
    input_dir = str(tmp_path / "in")
    quarantine_dir = str(tmp_path / "quarantine")

    rows = read(spark, input_dir, quarantine=quarantine_dir).collect()
    assert {row.id: row.features for row in rows} == {i: [i, 2] for i in (0, 1, 2, 4)}
    [bad_row] = spark.read.parquet(quarantine_dir).collect()
    assert (bad_row.file_path[-5:], bad_row.line_no, bad_row.line) == (
        "b.txt",
        1,
        "oops",
    )

    with pytest.raises(Exception, match=r"malformed line 1 of .*b\.txt"):
        read(spark, input_dir, 2, strict=True).count()
    with pytest.raises(Exception, match=r"malformed line 1 of .*b\.txt"):
        read(spark, input_dir).count()
