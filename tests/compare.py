"""Compare a Spark result with a DuckDB check query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from fleetlog.sources.tables import SCHEMAS


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    usage = os.path.join(data_dir, "part_usage.parquet")
    if os.path.exists(usage):
        con.execute("CREATE VIEW part_usage_positioned AS SELECT * EXCLUDE (file_row_number), "
                    f"'file:{usage}' AS _file, file_row_number AS _row "
                    f"FROM read_parquet('{usage}', file_row_number = true)")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (bool, int, str)):
        return v
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff_rows(spark_df, con, sql, limit: int = 5) -> str | None:
    """None when equal as multisets (same columns in the same order); else a description."""
    cols, drows = duck_rows(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} duck={cols}"
    srows = spark_rows(spark_df)
    cs, cd = Counter(srows), Counter(drows)
    if cs == cd:
        return None
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return (f"rows differ: spark={len(srows)} duck={len(drows)}; "
            f"only spark: {only_s}; only duck: {only_d}")
