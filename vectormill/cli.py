"""The command line: `run` jobs by name, `split` text, or `project` and `plot` points."""

from __future__ import annotations

import argparse
import posixpath
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vectormill import storage
from vectormill.functions.draws import DEFAULT_SEED
from vectormill.operators.clustering import N_CLUSTERS
from vectormill.operators.logistic import DEFAULT_ASCENT
from vectormill.operators.plotting import COORDS_SCHEMA, PLOT_POINTS, project_to_2d
from vectormill.operators.quantiles import N_BINS
from vectormill.operators.sampling import HOLDOUT_EVERY, SAMPLE_FRACTION
from vectormill.plans.classification import run_split
from vectormill.plans.clustering import plot_assigned, run_plot
from vectormill.plans.runner import JOBS, RunSettings, run_jobs
from vectormill.session import build_session
from vectormill.sources.files import read_assignment_table
from vectormill.sources.lines import read_lines
from vectormill.sources.parsing import infer_field_count
from vectormill.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session(options.master, {"spark.log.level": options.spark_log_level})
    options.command(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = RunSettings(
        points=options.points or f"{options.base}/input/points",
        labeled=options.labeled or f"{options.base}/input/labeled",
        point_dim=options.point_dim,
        labeled_dim=options.labeled_dim,
        k=options.clusters,
        n_bins=options.bins,
        fraction=options.fraction,
        seed=options.seed,
        ordered=options.ordered,
        strict=options.strict,
        rate=options.rate,
        tolerance=options.tolerance,
        max_iterations=options.max_iterations,
    )
    run_jobs(spark, options.jobs, options.base, settings).show()


def _split(spark: SparkSession, options: argparse.Namespace) -> None:
    run_split(read_lines(spark, options.input), options.output, options.every)


def _project(spark: SparkSession, options: argparse.Namespace) -> None:
    points = read_assignment_table(spark, options.assigned)
    dim = points.selectExpr("coalesce(max(size(features)), 2)").first()[0]
    project_to_2d(points, dim).write.parquet(options.output)


def _plot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Join cluster assignments to 2D coordinates for plotting.

    A job's text output has no ids or guaranteed order, so its `assigned` table is read instead.
    """
    coords = read_table(spark, options.coords, COORDS_SCHEMA)
    attempt_dir, basename = posixpath.split(options.assignments.rstrip("/"))
    path = posixpath.join(attempt_dir, "assigned")
    if basename in ("assigned", "assignments") and storage.exists(spark, path):
        plot_assigned(
            read_assignment_table(spark, path), coords, options.output, options.limit
        )
    else:
        lines = read_lines(spark, options.assignments)
        dim = options.dim or infer_field_count(lines) - 2
        run_plot(lines, dim, coords, options.output, options.limit, options.strict)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vectormill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit gives"
    )
    parser.add_argument("--spark-log-level", default="WARN", help="Spark's own logging")
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", help="run learning jobs in order, skipping finished ones"
    )
    run.set_defaults(command=_run)
    run.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="job", help=", ".join(JOBS)
    )
    run.add_argument(
        "--base", required=True, help="folder that gets one subfolder per job"
    )
    run.add_argument("--points", help="clustering input (default: BASE/input/points)")
    run.add_argument(
        "--labeled", help="holds train and test (default: BASE/input/labeled)"
    )
    run.add_argument(
        "--point-dim", type=int, help="features per point (default: inferred)"
    )
    run.add_argument(
        "--labeled-dim", type=int, help="features per labeled row (default: inferred)"
    )
    run.add_argument(
        "--clusters", type=int, default=N_CLUSTERS, help="number of starting centers"
    )
    run.add_argument("--bins", type=int, default=N_BINS, help="bins per feature")
    run.add_argument(
        "--fraction", type=float, default=SAMPLE_FRACTION, help="sample for the bins"
    )
    run.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of all random draws"
    )
    run.add_argument(
        "--ordered", action="store_true", help="write assignments in input order"
    )
    run.add_argument("--strict", action="store_true", help="fail on a malformed line")
    run.add_argument(
        "--rate", type=float, default=DEFAULT_ASCENT.rate, help="logistic step size"
    )
    run.add_argument("--tolerance", type=float, help="change at which a fit stops")
    run.add_argument(
        "--max-iterations", type=int, help="iterations after which a fit stops"
    )

    split = commands.add_parser("split", help="split text into train and test folders")
    split.set_defaults(command=_split)
    split.add_argument("input", help="text file or folder")
    split.add_argument("output", help="new folder that gets train and test")
    split.add_argument(
        "--every", type=int, default=HOLDOUT_EVERY, help="every Nth line is test"
    )

    project = commands.add_parser(
        "project", help="give clustered points plane coordinates"
    )
    project.set_defaults(command=_project)
    project.add_argument(
        "assigned", help="the table of that name from a clustering job"
    )
    project.add_argument("output", help="new Parquet table (id, x, y)")

    plot = commands.add_parser(
        "plot", help="pair the first assignments with plane coordinates"
    )
    plot.set_defaults(command=_plot)
    plot.add_argument(
        "assignments", help="a job's assigned table, or an archive of text"
    )
    plot.add_argument(
        "coords", help="Parquet table (id, x, y); an archive's ids count its lines"
    )
    plot.add_argument("output", help="new folder that gets plot and quarantine")
    plot.add_argument("--dim", type=int, help="features per point (default: inferred)")
    plot.add_argument(
        "--limit", type=int, default=PLOT_POINTS, help="how many lines to take"
    )
    plot.add_argument("--strict", action="store_true", help="fail on a malformed line")
    return parser
