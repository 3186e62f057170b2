"""Small synthetic test tables with hot keys, ties and malformed rows."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

INF, NAN = float("inf"), float("nan")

TYPES = {
    **dict.fromkeys(["id", "line_no", "msg_id", "point_id", "vec_id"], pa.int64()),
    **dict.fromkeys(["label", "cluster_no", "feature", "cut_index"], pa.int32()),
    **dict.fromkeys(["x", "y", "cut"], pa.float64()),
    **dict.fromkeys(["features", "center", "weights"], pa.list_(pa.float64())),
    **dict.fromkeys(["observed_at", "arrived_at"], pa.timestamp("us", "UTC")),
    "bins": pa.list_(pa.int32()),
    "embedding": pa.list_(pa.float32()),
}

SENSORS = ["hot"] * 4 + [None, "", "Hot", "hot ", "é", "é", "￮", "\U0001f600"]
FILES = ["hot.csv"] * 2 + ["Hot.csv", "a/10.csv", "a/9.csv", "ä'.csv"]
LABELS = [0] * 8 + [1] * 8 + [-1, 2, None]
FOLDERS = ["train"] * 15 + ["test"] * 4

# Intentionally unusual numeric formats and malformed values.
EDGE_CASE_NUMBERS = [
    ".5",
    "1.",
    "+2.5E-1",
    " \t1 ",
    "-0",
    "0." + "0" * 300 + "1",
    "1e-999",
    "007",
]
INVALID_NUMBERS = [
    "",
    " ",
    "NA",
    "NaN",
    "-Infinity",
    "1e999",
    "1d",
    "2f",
    "0x1p3",
    "1 2",
    "1.2.3",
]
INVALID_NUMBERS += [
    "+",
    ".",
    "e5",
    "1e",
    "١",
    "−1",
    "1\r",
    "\x0b1",
    "1\n",
    "1_0",
    '"1"',
]


def write_table(path, **columns):
    arrays = {
        name: pa.array(columns[name], TYPES.get(name, pa.string())) for name in columns
    }
    pq.write_table(pa.table(arrays), path)


def write_edge_case_tables(output_dir):
    rng = np.random.default_rng(7)

    def write(name, **columns):
        write_table(output_dir / f"{name}.parquet", **columns)

    def sample(options, n):
        return [options[index] for index in rng.integers(len(options), size=n)]

    def make_ids(n):
        return (rng.permutation(3 * n)[:n] - n) * (2**33 + 1)

    def make_vectors(n, dim):
        """Generate vectors in three clusters, rounded to multiples of 1/256 so sums are exact."""
        cluster_means = np.random.default_rng(dim).normal(size=(3, dim))
        noisy = cluster_means[rng.integers(3, size=n)] + rng.normal(size=(n, dim))
        return (np.rint(noisy * 256) / 256).tolist()

    def make_skewed_vectors(n, dim):
        """Generate vectors where a third are identical, one is all 0.0 and one is all -0.0."""
        rows = make_vectors(n, dim)
        rows[::3] = [rows[0]] * len(rows[::3])
        rows[1], rows[2] = [0.0] * dim, [-0.0] * dim
        return rows

    def inject_invalid(rows):
        valid = rows[-1]
        corrupted = [[bad_value, *valid[1:]] for bad_value in (None, NAN, INF, -INF)]
        invalid = [None, [], valid[1:], valid * 3, [*valid[2:], NAN, None], *corrupted]
        return rows[: -len(invalid)] + invalid

    def make_csv_lines(first_fields, rows):
        fields = [[first, *map(repr, row)] for first, row in zip(first_fields, rows)]
        for index, text in enumerate(
            EDGE_CASE_NUMBERS + INVALID_NUMBERS + INVALID_NUMBERS
        ):
            fields[3 * index + 1][[-1, 0, 3][index % 3]] = text
        lines = [sample([",", ", ", " ,\t"], 1)[0].join(row) for row in fields]
        valid = lines[0]
        lines[-8:] = [
            "",
            " \t",
            ",,,",
            "1",
            valid[:20],
            valid + ",,1",
            valid + ", ,,",
            valid * 50,
        ]
        return lines

    def make_line_metadata(n):
        return {
            "id": make_ids(n),
            "file_path": sample(FILES, n),
            "line_no": rng.integers(n // 4, size=n),
        }

    label_texts = ["0"] * 9 + ["1.0e+00"] * 9 + ["0.9", "-1.9", "2"]
    labeled_lines = make_csv_lines(
        sample(label_texts, 1300), make_skewed_vectors(1300, 18)
    )
    write(
        "labeled_lines",
        **make_line_metadata(1300),
        folder=sample(FOLDERS, 1300),
        line=labeled_lines,
    )

    point_metadata = make_line_metadata(200)
    write(
        "point_lines",
        **point_metadata,
        line=make_csv_lines(
            sample(["", "7", "näme"], 200), make_skewed_vectors(200, 48)
        ),
    )

    assignments = [
        f"({cluster},([{','.join(map(repr, vector))}],1))"
        for cluster, vector in zip(
            sample([0, 0, 0, 2, "003", 999999999], 120), make_skewed_vectors(120, 8)
        )
    ]
    ones = ",".join("1" * 7)
    assignments += [f"(7,([{ones},.5],1))"]
    assignments += [f"(8,([{ones},0.1],1))"] * 3 + [f"(9,([{ones},1E-1],1))"] * 3
    assignments += [
        f"(1,([{ones},{text}],1))" for text in [*INVALID_NUMBERS, " 1", "1,1"]
    ]
    assignments += [
        "",
        "(1,([],1))",
        assignments[0][:-1],
        assignments[0] * 2,
        assignments[0] + "\n",
    ]
    assignments += [f"({cluster},([{ones},1],1))" for cluster in ("", -1, 10**9)]
    assignment_metadata = make_line_metadata(len(assignments))
    write("assignment_lines", **assignment_metadata, line=assignments)

    plot_ids = np.union1d(point_metadata["id"][10:], assignment_metadata["id"][10:])
    coords = [-1.5, -0.5, -0.0, 0.0, 0.5, 1.0, 2.25] * 3 + [None, NAN, INF]
    write(
        "plot_coords",
        id=plot_ids,
        x=sample(coords, len(plot_ids)),
        y=sample(coords, len(plot_ids)),
    )

    point_ids = make_ids(240)
    sensors = sample(SENSORS, 240)
    write(
        "point_vectors",
        id=point_ids,
        sensor=sensors,
        features=inject_invalid(make_skewed_vectors(240, 18)),
    )
    write(
        "labeled_vectors",
        id=make_ids(150),
        sensor=sample(SENSORS, 150),
        label=sample(LABELS, 150),
        features=inject_invalid(make_skewed_vectors(150, 18)),
    )
    write(
        "embeddings",
        vec_id=make_ids(60),
        embedding=inject_invalid(make_skewed_vectors(60, 64)),
    )

    bins = rng.choice([0, 1, 2, 63], size=(150, 20)).tolist()
    bins[::3] = [bins[0]] * 50
    invalid_bins = [[bad_value] + [1] * 19 for bad_value in (None, -1, 64)]
    bins[-8:] = [None, [], [1] * 21, *invalid_bins, [9] * 20, [8] * 20]
    write(
        "binned_vectors",
        id=make_ids(150),
        folder=[*sample([*FOLDERS, "spare"], 148), "test", "train"],
        label=[*sample([*LABELS, -(2**31)], 148), 77, 2**31 - 1],
        bins=bins,
    )

    midnight = datetime(2025, 3, 4, tzinfo=UTC)
    hours = [midnight + timedelta(hours=offset) for offset in (-30, 0, 1, 49)]
    timestamps = [
        hour + timedelta(microseconds=offset) for hour in hours for offset in (-1, 0)
    ]
    feed = {
        "msg_id": make_ids(150),
        "point_id": sample([point_ids[0]] * 12 + [None, 5, 6, *point_ids[-20:]], 150),
        "sensor": sample(SENSORS, 150),
        "label": sample(LABELS, 150),
        "features": inject_invalid(make_skewed_vectors(150, 18)),
        "observed_at": sample(
            [*timestamps, None, datetime(1969, 12, 31, 23, 59, 59, 5, UTC)], 150
        ),
        "arrived_at": sample(timestamps, 150),
    }
    delivery_order = rng.permutation([*range(150), *range(130, 150), *[4] * 70])
    write(
        "vector_feed",
        **{name: [values[i] for i in delivery_order] for name, values in feed.items()},
    )

    set_sizes = {
        "main": 6,
        "retry_a": 5,
        "retry_b": 4,
        "some": 3,
        "single": 1,
        "codebook": 200,
    }
    centers = {name: make_vectors(k, 18) for name, k in set_sizes.items()}
    centers["main"][4] = centers["main"][1]
    centers["retry_a"][0] = centers["retry_b"][2] = [1e6] * 18
    centers["coded"] = [*make_vectors(4, 48), [NAN] * 48, [1.0]]
    center_rows = [
        (name, 1000 - 3 * i, c) for name in centers for i, c in enumerate(centers[name])
    ]
    write(
        "start_centers",
        **dict(zip(["center_set", "cluster_no", "center"], zip(*center_rows))),
    )

    baseline, challenger = make_vectors(2, 18)
    models = {
        "baseline": baseline,
        "challenger": challenger,
        'it\'s "steep"': [4096 * weight for weight in baseline],
        "all_zero": [0.0] * 18,
        "short": baseline[1:],
        "spoiled": [NAN, *baseline[1:]],
    }
    write("linear_models", model_name=list(models), weights=list(models.values()))

    edges = [1.0, 0.0, -0.0, -1.5]
    cuts = [(j, i, cut) for j in range(1, 20) for i, cut in enumerate(edges[: j + 1])]
    write("bin_edges", **dict(zip(["feature", "cut_index", "cut"], zip(*cuts))))
