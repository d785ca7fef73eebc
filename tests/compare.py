"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from riskframe.sources.tables import CREDIT_TABLES


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in CREDIT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None, rel=1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        got = got.sort_values(key, na_position="first").reset_index(drop=True)
        expected = expected.sort_values(key, na_position="first").reset_index(drop=True)
    else:
        cols = list(got.columns)
        got = got.astype(object).where(got.notna(), None)
        expected = expected.astype(object).where(expected.notna(), None)
        got = got.sort_values(cols, key=lambda s: s.map(repr)).reset_index(drop=True)
        expected = expected.sort_values(cols, key=lambda s: s.map(repr)).reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), expected[c].tolist())):
            if not _close(a, b, rel):
                bad.append((c, i, a, b))
    assert not bad, bad[:10]
