"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

TABLES = ["property_records", "assessment_history", "parcel_shapes", "parcel_updates", "roll_pages"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if json_cols_value:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", format(v.quantize(decimal.Decimal("0.01")) if v == v.to_integral_value() or True else v, "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", format(decimal.Decimal(v).quantize(decimal.Decimal("0.01")), "f"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, json_cols: set[int] = frozenset()) -> Counter:
    return Counter(tuple(_norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, json_columns: tuple[str, ...] = ()) -> None:
    cols, expected = duck_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    idx = {i for i, c in enumerate(cols) if c in json_columns}
    g, e = normalize(got, idx), normalize(expected, idx)
    if g != e:
        only_g = list((g - e).elements())[:5]
        only_e = list((e - g).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(g.values())} vs duckdb {sum(e.values())}\n"
            f"only in spark: {only_g}\nonly in duckdb: {only_e}"
        )
