"""Helpers for comparing a job's output with the result of its SQL definition."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.definitions import get_sql_definition

# Floating-point summation order determines which way a rounding tie goes. This macro forces ties down or up and
# rounds all other values normally, giving the only two alternative results that are accepted.
_ROUND_TIES = "CREATE MACRO round_ties(x, digits) AS round_even(x {} (1e-6 + abs(x) * 1e-14), digits); "


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(
    actual: pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that ``actual`` has the same rows as its SQL definition, comparing only the columns the SQL returns."""
    expected = run_sql(get_sql_definition(name), data_dir)
    assert [
        column for column in actual.column_names if column in expected.column_names
    ] == expected.column_names
    actual = _sort_table(actual.select(expected.column_names))
    expected = _sort_table(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    mismatch_mask = _compute_mismatch_mask(actual, expected)
    for sign in "-+":
        if mismatch_mask.any() and "round_even(" in get_sql_definition(name):
            sql = _ROUND_TIES.format(sign) + get_sql_definition(name).replace(
                "round_even(", "round_ties("
            )
            if (
                alternative := _sort_table(run_sql(sql, data_dir))
            ).num_rows == actual.num_rows:
                mismatch_mask &= _compute_mismatch_mask(actual, alternative)
    for column, row_indices in zip(
        actual.column_names, map(np.flatnonzero, mismatch_mask)
    ):
        assert not len(row_indices), (
            f"{column} differs on {len(row_indices)} of {len(actual)} rows, first:\n"
            f"{actual.slice(row_indices[0], 1).to_pylist()}\n{expected.slice(row_indices[0], 1).to_pylist()}"
        )


def _compute_mismatch_mask(actual: pa.Table, expected: pa.Table) -> np.ndarray:
    """Return a boolean mask of shape (columns, rows) that is true where the values differ."""

    def find_mismatches(
        actual_col: pa.ChunkedArray, expected_col: pa.ChunkedArray
    ) -> np.ndarray:
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        return ~matches | (
            actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy()
        )

    return np.array(
        [find_mismatches(*columns) for columns in zip(actual.columns, expected.columns)]
    )


def _sort_table(table: pa.Table) -> pa.Table:
    tz_naive_schema = pa.schema(
        [
            (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]
    )
    sort_fields = sorted(
        tz_naive_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(tz_naive_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
