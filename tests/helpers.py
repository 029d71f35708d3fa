"""Test helpers for writing input tables, running SQL, reading reports and comparing results."""

import csv
import math
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelsift.operators.examples import Examples
from reelsift.runtime import create_local_table, materialize
from reelsift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema((c, _ARROW_TYPES[dtype]) for c, dtype in fields)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def film(number: int, **values) -> dict:
    """Build a valid film record derived from `number`, with `values` as overrides."""
    return {
        "film_id": f"fm{number}",
        "title": f"Film {number}",
        "release_year": 1980 + number % 45,
        "runtime_minutes": 80.0 + number * 7 % 61,
        "genres": "Drama",
        "average_rating": (30 + number * 13 % 60) / 10,
        "num_votes": 1000 + number * 7919 % 50_000,
        **values,
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"{row} is not {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    def mask_floats(value):
        if isinstance(value, list):
            return [mask_floats(item) for item in value]
        return None if isinstance(value, float) else value

    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: repr(mask_floats(row)))


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def read_csv_report(report_dir: Path) -> list[dict]:
    """Read the rows of a report. The directory must contain exactly one CSV file."""
    (path,) = report_dir.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def read_csv_table(table_dir: Path) -> pd.DataFrame:
    """Read all CSV files in a directory into a pandas DataFrame of strings."""
    rows = []
    for path in table_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return pd.DataFrame(rows)


def assert_report_matches(
    report_dir: Path, expected: pa.Table, sort_columns: list[str]
) -> None:
    """Assert that a CSV report matches the `expected` rows sorted by `sort_columns`."""
    expected_rows = expected.sort_by(
        [(name, "ascending") for name in sort_columns]
    ).to_pylist()
    actual_rows = read_csv_report(report_dir)
    assert len(actual_rows) == len(expected_rows) > 0
    for row, values in zip(actual_rows, expected_rows):
        parsed = [
            type(value)(row[name])
            for name, value in values.items()
            if value is not None
        ]
        assert _is_close(
            parsed, [value for value in values.values() if value is not None]
        )


def read_text_report(report_dir: Path) -> list[str]:
    """Read the lines of a report. The directory must contain exactly one text file."""
    (path,) = report_dir.glob("*.txt")
    return path.read_text(encoding="utf-8").splitlines()


def compute_scored_films(data_dir: str) -> pd.DataFrame:
    """Clean and score the films in pandas and join their segments, indexed by `film_id`."""
    films = pd.read_parquet(f"{data_dir}/films.parquet").set_index("film_id")
    films = films.dropna(subset=["genres", "runtime_minutes"])
    rating_pct = films.average_rating.rank(pct=True)
    votes_pct = films.num_votes.rank(pct=True)
    return films.assign(
        log_votes=np.log1p(films.num_votes),
        rating_pct=rating_pct,
        votes_pct=votes_pct,
        love_score=rating_pct * votes_pct,
        cult_factor=rating_pct - votes_pct,
    ).join(pd.read_parquet(f"{data_dir}/film_labels.parquet").set_index("film_id"))


def engagement_points(films: pd.DataFrame) -> pd.DataFrame:
    """Return the min-max scaled engagement features of scored films."""
    features = films[["average_rating", "log_votes", "love_score", "cult_factor"]]
    return ((features - features.min()) / (features.max() - features.min())).fillna(0.0)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with one row per entry in `points`."""
    return ((np.asarray(points)[:, None] - np.asarray(other_points)[None]) ** 2).sum(
        axis=2
    )


def make_examples(spark, features: np.ndarray, labels: np.ndarray) -> Examples:
    """Build `Examples` keyed by row number, with features named f0, f1 and so on."""
    rows = zip(range(len(labels)), labels.tolist(), features.astype(float).tolist())
    df = create_local_table(
        spark, rows, "key bigint, label bigint, features array<double>"
    )
    return Examples.of(
        materialize(df), [f"f{index}" for index in range(len(features[0]))]
    )


def measure_peak_bytes(action: Callable[[], object]) -> int:
    """Return the peak bytes allocated by Python and NumPy while running `action`."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_batch_bytes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each Arrow batch passed to a Python task."""

    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    return [row.size for row in df.mapInArrow(measure, "size bigint").collect()]
