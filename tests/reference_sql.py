"""Runs reference SQL over the input tables and brings rows into a comparable form."""

from __future__ import annotations

import duckdb


def duck_views(data_dir: str, names) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each named table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def rows_of(df, cols=None, digits: int = 6):
    """Rows of a Spark DataFrame as sorted tuples, doubles rounded."""
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def duck_rows(con, sql: str, digits: int = 6):
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)
