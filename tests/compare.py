"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``data_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        raise AssertionError(f"{label}: {len(a)} Spark rows vs {len(b)} reference rows\n"
                             f"only in Spark: {only_a}\nonly in reference: {only_b}")


def assert_same_table(got, con: duckdb.DuckDBPyConnection, sql: str, label: str = "") -> None:
    """Compare a Spark DataFrame with reference SQL inside DuckDB.

    The Spark rows travel as Arrow; both sides are compared as multisets
    with ``EXCEPT ALL`` in both directions, numbers rounded to 6 decimals.
    """
    con.register("got_t", got.toArrow())
    con.execute(f"CREATE OR REPLACE TEMP VIEW exp_t AS {sql}")
    shape = con.sql("SELECT * FROM exp_t LIMIT 0")
    types = {c: str(t) for c, t in zip(shape.columns, shape.types)}

    def proj(cols):
        out = []
        for c in cols:
            t = types.get(c, "")
            numeric = any(k in t for k in ("DECIMAL", "DOUBLE", "FLOAT", "INT", "HUGEINT"))
            out.append(f'round(CAST("{c}" AS DOUBLE), 6) AS "{c}"' if numeric else f'"{c}"')
        return ", ".join(out)

    cols = list(con.sql("SELECT * FROM exp_t LIMIT 0").columns)
    p = proj(cols)
    n_got = con.sql("SELECT count(*) FROM got_t").fetchall()[0][0]
    n_exp = con.sql("SELECT count(*) FROM exp_t").fetchall()[0][0]
    extra = con.sql(f"SELECT {p} FROM got_t EXCEPT ALL SELECT {p} FROM exp_t").limit(5).fetchall()
    missing = con.sql(f"SELECT {p} FROM exp_t EXCEPT ALL SELECT {p} FROM got_t").limit(5).fetchall()
    if extra or missing or n_got != n_exp:
        raise AssertionError(f"{label}: {n_got} Spark rows vs {n_exp} reference rows\n"
                             f"only in Spark: {extra}\nonly in reference: {missing}")
