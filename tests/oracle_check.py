"""Compare a Spark result with its reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["stock_months", "stock_days", "accounts", "bond_issues", "bond_issuers",
                 "bond_trades", "option_quotes", "factor_file_monthly", "factor_file_daily",
                 "q_factor_file", "macro_file", "industry_file"]


def run_sql(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple)) and pd.isna(v)):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10]
    return v


def assert_same(spark_df, sql: str, source_dir: str, keys: list[str], rel: float = 1e-9,
                abs_tol: float = 1e-9) -> int:
    got = spark_df.toPandas()
    want = run_sql(sql, source_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(g[col].tolist(), w[col].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (col, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (col, i, a, b)
            else:
                assert a == b, (col, i, a, b)
    return len(got)
