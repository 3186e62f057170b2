import json
import logging

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from tests.building import write_lines, read_output_lines
from tests.odd_tables import write_table
from vectormill import BinGrid, cli, frames
from vectormill.plans.classification import (
    run_bayes,
    run_discretize,
    run_logistic,
    run_split,
    split_lines,
)
from vectormill.queries.inputs import Tables
from vectormill.sources import models
from vectormill.sources.parsing import MalformedInputError


def _read_report(base_dir, job):
    return json.loads((base_dir / job / "finished.json").read_text())


@pytest.fixture
def two_groups():
    """Return CSV lines from two Gaussian clusters, labeled by cluster, with one blank line."""
    rng = np.random.default_rng(11)
    labels = rng.integers(2, size=1500)
    vectors = rng.normal(size=(1500, 3)) + 8 * labels[:, None] - 4
    lines = [
        ", ".join(map(str, [label, *vector])) for label, vector in zip(labels, vectors)
    ]
    lines[7] = ""
    return lines


def test_cli_runs_classification(spark, tmp_path, two_groups, caplog):
    caplog.set_level(logging.INFO, "vectormill")
    write_lines(tmp_path / "raw" / "a.csv", two_groups[:1001])
    write_lines(tmp_path / "raw" / "b.csv", two_groups[1001:])
    split_dir = tmp_path / "input" / "labeled"

    cli.main(["split", str(tmp_path / "raw"), str(split_dir)])
    assert read_output_lines(split_dir / "test") == two_groups[::5]
    assert read_output_lines(split_dir / "train") == [
        line for i, line in enumerate(two_groups) if i % 5
    ]

    cli.main(
        [
            "run",
            "discretize",
            "bayes",
            "logistic",
            "--base",
            str(tmp_path),
            "--bins",
            "16",
        ]
    )
    assert _read_report(tmp_path, "discretize")["rows_rejected"] == 1
    for job in ("bayes", "logistic"):
        assert _read_report(tmp_path, job)["total"] == 300
        assert _read_report(tmp_path, job)["accuracy"] > 0.98
    assert "logistic iteration 1: change 1, weights [" in caplog.text
    assert caplog.text.count("total: 300, accuracy: ") == 2


def test_cli_runs_clustering_and_plotting(spark, tmp_path, two_groups, caplog):
    caplog.set_level(logging.INFO, "vectormill")
    write_lines(tmp_path / "input" / "points" / "a.csv", two_groups)
    cli.main(["run", "kmeans", "--base", str(tmp_path), "--clusters", "2", "--ordered"])
    output_dir = tmp_path / "kmeans" / "attempt-1"
    clusters = [line[1] for line in read_output_lines(output_dir / "assignments")]
    assert (
        len(set(zip(clusters, (line[0] for line in two_groups if line), strict=True)))
        == 2
    )
    assignments = sorted(spark.read.parquet(str(output_dir / "assigned")).collect())
    assert [str(row.cluster_no) for row in assignments] == clusters
    assert (
        len(models.read_centers(spark, str(output_dir / "centers"), "kmeans", 3)) == 2
    )
    assert "kmeans iteration 1: change" in caplog.text

    coords_path = tmp_path / "coords.parquet"
    plot_dir = str(tmp_path / "plot")
    write_table(coords_path, id=[0, 1, 2, 4], x=[0, 1, None, 4], y=[0, 1, 2, 4])
    cli.main(
        [
            "plot",
            str(output_dir / "assignments"),
            str(coords_path),
            plot_dir,
            "--limit",
            "4",
        ]
    )
    expected = [(i, i, int(clusters[i]), i, i) for i in (0, 1)]
    assert sorted(spark.read.parquet(f"{plot_dir}/plot").collect()) == expected
    assert "2 of 4 taken lines have no coordinates" in caplog.text


@pytest.mark.parametrize(
    ("options", "name"), [([], "assigned"), (["--ordered"], "assignments")]
)
def test_plotted_points_keep_their_clusters_after_rejected_lines(
    spark, tmp_path, options, name
):
    lines = [f"p,{100 * (number % 2)},{number % 3}" for number in range(60)]
    write_lines(
        tmp_path / "input" / "points" / "a.csv",
        ["name,a,b", *lines[:9], "", *lines[9:]],
    )
    cli.main(["run", "kmeans", "--base", str(tmp_path), "--clusters", "4", *options])
    output_dir = tmp_path / "kmeans" / "attempt-1"
    coords_path = str(tmp_path / "coords")
    cli.main(["project", str(output_dir / "assigned"), coords_path])
    cli.main(["plot", str(output_dir / name), coords_path, str(tmp_path / "out")])
    plot_rows = spark.read.parquet(str(tmp_path / "out" / "plot")).collect()
    cluster_x_signs = {(row.cluster_no, row.x > 0) for row in plot_rows}
    assert (
        len(plot_rows) == 60 and len(cluster_x_signs) == len(dict(cluster_x_signs)) > 1
    )


@pytest.mark.parametrize("job", ["kmeans", "discretize", "logistic"])
def test_strict_job_fails_without_writing_output(spark, tmp_path, two_groups, job):
    write_lines(tmp_path / "input" / "points" / "a.csv", two_groups)
    write_lines(tmp_path / "input" / "labeled" / "train" / "a.csv", two_groups)
    with pytest.raises(
        MalformedInputError, match=r"line 7 of .*a\.csv: blank \(1 in all\)"
    ):
        cli.main(["run", job, "--base", str(tmp_path), "--strict"])
    assert not (tmp_path / job).exists()


def test_cli_sets_training_hyperparameters(spark, tmp_path, two_groups, caplog):
    write_lines(tmp_path / "input" / "labeled" / "train" / "a.csv", two_groups)
    training_args = ["--rate", "1e-9", "--tolerance", "0", "--max-iterations", "2"]
    cli.main(["run", "logistic", "--base", str(tmp_path), *training_args])
    saved_models = models.read_linear_models(
        spark, str(tmp_path / "logistic" / "attempt-1" / "model"), 3
    )
    assert _read_report(tmp_path, "logistic")["iterations"] == 2
    assert 0 < saved_models["logistic"].weights.max() < 1e-4
    assert "ran out of iterations" in caplog.text and "taking 4 fields" in caplog.text


def test_split_reads_and_shuffles_input_once(spark, tmp_path):
    lines_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(ids: pa.Array) -> pa.Array:
        lines_read.add(len(ids))
        return ids.cast(pa.string())

    metadata_df = spark.range(50).selectExpr(
        "id", "'a.csv' AS file_path", "id AS line_no"
    )
    split_df = run_split(
        metadata_df.withColumn("line", count_reads("id")), str(tmp_path / "out")
    )
    assert len(split_df.collect()) == lines_read.value == 50


def test_split_preserves_invalid_utf8_bytes(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes(b"caf\xe9,1\n")
    cli.main(["split", str(tmp_path / "raw.csv"), str(tmp_path / "out")])
    [part_file] = (tmp_path / "out" / "test").glob("part-*")
    assert part_file.read_bytes() == b"caf\xe9,1\n"


def test_progress_goes_to_stderr_unless_logging_is_configured(monkeypatch, capsys):
    logging.getLogger("vectormill.plans").info("handled by the application")
    monkeypatch.setattr(logging.getLogger(), "handlers", [])
    logging.getLogger("vectormill.plans").info("shown by default")
    assert capsys.readouterr().err.partition(" INFO ")[2] == "shown by default\n"


def test_bayes_counts_rejected_rows(spark, tmp_path):
    rows = [("train", 5, [0]), ("train", 6, [1]), ("test", 6, [1]), ("test", 7, [1])]
    rows += [
        ("train", None, [0]),
        ("train", 8, [2]),
        ("test", 5, [0, 0]),
        ("test", 5, None),
    ]
    folders, labels, bins = zip(*rows)
    write_table(
        tmp_path / "in.parquet", id=range(8), folder=folders, label=labels, bins=bins
    )
    run = run_bayes(
        spark, str(tmp_path / "in.parquet"), BinGrid(1, 2), str(tmp_path / "out")
    )
    assert (run.counts, run.n_classes, run.score) == ((8, 4, 2), 2, (1, 2, 0.5))


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (run_discretize, [BinGrid(18)]),
        (run_logistic, [18]),
        (run_split, []),
    ],
)
def test_jobs_reject_existing_output_dir(spark, tmp_path, odd_tables, job, arguments):
    with pytest.raises(FileExistsError):
        job(Tables(spark, odd_tables).lines("labeled_lines"), *arguments, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_training_on_split_text_stays_in_jvm(spark, tmp_path, python_scans):
    line_expr = "if(id % 2 = 0, '0,-1,-2', '1,2,1') AS line"
    lines_df = spark.range(20).selectExpr(
        "id", "'a.csv' AS file_path", "id AS line_no", line_expr
    )
    run = run_logistic(split_lines(lines_df), 2, str(tmp_path / "run"))
    predictions = sorted(run.predictions.select("id", "prediction").collect())
    assert predictions == [(0, 0), (5, 1), (10, 0), (15, 1)]
    assert run.fit.iterations > 1 and not python_scans


@pytest.mark.parametrize(("first_broken", "n_stored"), [(3, 0), (11_000, 1)])
def test_strict_job_stores_no_rows_after_detecting_malformed_input(
    spark, tmp_path, monkeypatch, first_broken, n_stored
):
    stored_paths, store = [], frames.store
    monkeypatch.setattr(
        frames, "store", lambda df, path: stored_paths.append(path) or store(df, path)
    )
    # Synthetic input with two intentionally malformed lines.
    line_expr = f"if(id IN ({first_broken}, 11999), 'broken', '1,2,1') AS line"
    metadata_exprs = "id", "'train' AS folder", "'a.csv' AS file_path", "id AS line_no"
    lines_df = spark.range(0, 12_000, 1, 1).selectExpr(*metadata_exprs, line_expr)
    with pytest.raises(
        MalformedInputError, match=rf"line {first_broken} of a.csv: width \(2 in all"
    ):
        run_logistic(lines_df, 2, str(tmp_path / "run"), strict=True)
    assert len(stored_paths) == n_stored and not (tmp_path / "run").exists()
