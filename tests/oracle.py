"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables.

Both results are compared as multisets inside DuckDB: doubles are rounded to six
places and timestamps compared as UTC instants.
"""

from __future__ import annotations

import glob
import os

import duckdb


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal_cols(con, rel: str) -> list[str]:
    cur = con.execute(f"DESCRIBE {rel}")
    out = []
    for name, typ, *_ in cur.fetchall():
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT"):
            out.append(f"round({q}, 6) AS {q}")
        elif typ.startswith("TIMESTAMP"):
            out.append(f"CAST({q} AS TIMESTAMPTZ) AS {q}")
        elif typ in ("DOUBLE[]", "FLOAT[]"):
            out.append(f"list_transform({q}, lambda x: round(x, 6)) AS {q}")
        else:
            out.append(q)
    return out


def compare(spark_df, sql: str, base_dir: str) -> tuple[int, int, int, int]:
    """(rows got, rows wanted, rows only in got, rows only in wanted)."""
    con = connect(base_dir)
    con.register("got_raw", spark_df.toArrow())
    con.execute(f"CREATE TEMP TABLE want_raw AS {sql}")
    got_cols = [d[0] for d in con.execute("SELECT * FROM got_raw LIMIT 0").description]
    want_cols = [d[0] for d in con.execute("SELECT * FROM want_raw LIMIT 0").description]
    assert got_cols == want_cols, (got_cols, want_cols)
    g = ", ".join(_normal_cols(con, "got_raw"))
    w = ", ".join(_normal_cols(con, "want_raw"))
    con.execute(f"CREATE TEMP TABLE got AS SELECT {g} FROM got_raw")
    con.execute(f"CREATE TEMP TABLE want AS SELECT {w} FROM want_raw")
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    only_got = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    only_want = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    if only_got or only_want:
        sample = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 3").fetchall()
        sample2 = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 3").fetchall()
        print("only in Spark:", sample, "only in DuckDB:", sample2)
    return n_got, n_want, only_got, only_want


def assert_same_rows(spark_df, sql: str, base_dir: str) -> None:
    n_got, n_want, only_got, only_want = compare(spark_df, sql, base_dir)
    assert (n_got, only_got, only_want) == (n_want, 0, 0), (n_got, n_want, only_got, only_want)
