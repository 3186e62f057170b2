import gzip
from types import SimpleNamespace

import numpy as np
import pytest

from tests.building import write_lines, read_output_lines
from vectormill import (
    read_assignments,
    read_binned,
    storage,
    write_assignments,
    write_binned,
)
from vectormill.frames import local_table, session_settings
from vectormill.sources import files
from vectormill.sources.journal import Journal
from vectormill.sources.lines import read_lines


def test_lines_are_numbered_across_files_and_blocks(spark, tmp_path):
    line_counts = {"B.txt": 700, "a/b/1.txt": 3, "empty.txt": 0, "z.txt": 1500}
    for name, n_lines in line_counts.items():
        write_lines(tmp_path / name, (f"{name} {i}" for i in range(n_lines)))
    (tmp_path / "zipped.gz").write_bytes(gzip.compress(b"\r\nlast"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = sorted(read_lines(spark, str(tmp_path), with_folder=True).collect())

    expected = [
        (i, f"{name} {i}")
        for name, n_lines in line_counts.items()
        for i in range(n_lines)
    ]
    assert [(row.line_no, row.line) for row in rows] == [
        *expected,
        (0, ""),
        (1, "last"),
    ]
    assert [row.id for row in rows] == list(range(len(rows)))
    assert {row.folder for row in rows} == {"a", tmp_path.name}


def test_line_numbering_avoids_materialization_and_survives_split_size_change(
    spark, tmp_path, capsys
):
    lines = [f"{number:05d}" for number in range(3000)]
    write_lines(tmp_path / "a.txt", lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
    write_lines(tmp_path / "a.txt", lines[::-1])
    lines_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(lines_df.select("line_no", "line").collect()) == list(
        enumerate(lines[::-1])
    )


def test_assignment_text_round_trip_preserves_precision_and_order(spark, tmp_path):
    random_doubles = np.random.default_rng(0).integers(2**62, size=(200, 2)).view(float)
    vectors = [
        [1.0, 0.00001],
        [5e-324, -1.7976931348623157e308],
        *random_doubles.tolist(),
    ]
    rows = [(index, 3, vector) for index, vector in enumerate(vectors)]
    assignments_df = local_table(spark, rows[::-1], files.ASSIGNMENTS_SCHEMA)
    write_assignments(assignments_df, str(tmp_path / "out"), ordered=True)

    assert read_output_lines(tmp_path / "out")[0] == "(3,([1.0,1.0E-5],1))"
    assert sorted(read_assignments(spark, str(tmp_path / "out"), 2).collect()) == rows


def test_binned_output_is_partitioned_by_folder(spark, tmp_path):
    rows = [(0, "train", 0, [0, 63]), (1, "test", None, [1, 2])]
    write_binned(local_table(spark, rows, files.BINNED_SCHEMA), str(tmp_path / "out"))
    assert sorted(read_binned(spark, str(tmp_path / "out")).collect()) == rows
    assert spark.read.parquet(f"{tmp_path}/out/folder=test").collect() == [
        (1, None, [1, 2])
    ]


@pytest.mark.parametrize(
    "write", [write_assignments, files.write_assignment_table, write_binned]
)
def test_writers_refuse_to_overwrite(spark, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))


def test_journal_finds_latest_entry_at_any_length(spark, tmp_path):
    (tmp_path / "_draft-left-by-a-stopped-writer").write_text("{")
    assert Journal(spark, str(tmp_path)).latest is None
    for number in range(18):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).latest == {"number": number}


def test_journal_rejects_stale_writer(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    stale_writer = Journal(spark, str(tmp_path))
    writer.append({"writer": 1})
    with pytest.raises(FileExistsError):
        stale_writer.append({"writer": 2})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.make_unique_path(session, "job").startswith("hdfs:///shared/")
