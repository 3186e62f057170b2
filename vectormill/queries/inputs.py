"""Input tables for the built-in queries, each stored as `<name>.parquet` in one directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vectormill.operators.bin_scores import BinGrid
from vectormill.operators.logistic import LinearModel
from vectormill.operators.nearest import Centers
from vectormill.operators.plotting import COORDS_SCHEMA
from vectormill.operators.quantiles import CUTS_SCHEMA
from vectormill.operators.vectors import valid_vectors
from vectormill.sources import models, parsing
from vectormill.sources.files import BINNED_SCHEMA
from vectormill.sources.lines import FOLDER_LINES_SCHEMA, LINES_SCHEMA, read_lines
from vectormill.sources.tables import read_table, stream_table

# Vector dimensions of sensor measurements, questionnaire forms, archived assignments and embeddings.
SENSOR_DIM = 18
FORM_DIM = 48
ARCHIVE_DIM = 8
EMBEDDING_DIM = 64

SENSOR_GRID = BinGrid(SENSOR_DIM)
CODED_GRID = BinGrid(20)

# Less stored vector data than this does not justify a separate task, even for training.
VECTOR_BYTES_PER_TASK = 1 << 20

SCHEMAS = {
    "labeled_lines": FOLDER_LINES_SCHEMA,
    "point_lines": LINES_SCHEMA,
    "assignment_lines": LINES_SCHEMA,
    "point_vectors": "id bigint, sensor string, features array<double>",
    "labeled_vectors": "id bigint, sensor string, label int, features array<double>",
    "binned_vectors": BINNED_SCHEMA,
    "vector_feed": (
        "msg_id bigint, point_id bigint, sensor string, label int, features array<double>,"
        " observed_at timestamp, arrived_at timestamp"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
    "plot_coords": COORDS_SCHEMA,
    "start_centers": models.CENTER_SETS_SCHEMA,
    "linear_models": "model_name string, weights array<double>",
    "bin_edges": CUTS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Readers for the input tables. Pass `spread=True` to get enough parallelism for training."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        bytes_per_task = VECTOR_BYTES_PER_TASK if spread else None
        return read_table(self.spark, self.path(name), SCHEMAS[name], bytes_per_task)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path(name), SCHEMAS[name])

    def lines(self, name: str) -> DataFrame:
        return read_lines(
            self.spark, self.path(name), SCHEMAS[name] == FOLDER_LINES_SCHEMA
        )

    def points(self, spread: bool = False) -> DataFrame:
        """Read the valid unlabeled measurements as (id, features)."""
        return valid_vectors(
            self.read("point_vectors", spread).drop("sensor"), SENSOR_DIM
        )

    def measurements(self, spread: bool = False) -> DataFrame:
        """Read the valid rows of `labeled_vectors`, including those with a null label."""
        return valid_vectors(self.read("labeled_vectors", spread), SENSOR_DIM)

    def labeled(self, spread: bool = False) -> DataFrame:
        return self.measurements(spread).filter("label IS NOT NULL")

    def messages(self) -> DataFrame:
        """Read the valid rows of `vector_feed` without deduplicating redelivered messages."""
        return valid_vectors(self.read("vector_feed"), SENSOR_DIM)

    def binned(self, spread: bool = False) -> DataFrame:
        """Read the rows of `binned_vectors` that have a label and valid bins."""
        return self.read("binned_vectors", spread).filter(CODED_GRID.usable())

    def forms(self) -> DataFrame:
        """Parse the well-formed `point_lines` into (id, features)."""
        return parsing.parse_points(self.lines("point_lines"), FORM_DIM).accepted()

    def labeled_text(self) -> DataFrame:
        """Parse the well-formed `labeled_lines` into (id, folder, label, features)."""
        return parsing.parse_labeled(self.lines("labeled_lines"), SENSOR_DIM).accepted()

    def training_text(self) -> DataFrame:
        return (
            self.labeled_text().filter("folder = 'train'").select("label", "features")
        )

    def archive(self) -> DataFrame:
        """Parse the well-formed `assignment_lines` into (id, cluster_no, features)."""
        return parsing.parse_assignments(
            self.lines("assignment_lines"), ARCHIVE_DIM
        ).accepted()

    def centers(
        self, name: str, dim: int = SENSOR_DIM, strict: bool = False
    ) -> Centers:
        return models.read_centers(
            self.spark, self.path("start_centers"), name, dim, strict
        )

    def linear_models(self, *names: str) -> dict[str, LinearModel]:
        """Load the named models, or all valid models if no names are given."""
        path = self.path("linear_models")
        return models.read_linear_models(self.spark, path, SENSOR_DIM, names or None)
