"""Comparison helpers: rows are normalised so Spark and DuckDB results compare as multisets."""

import datetime as dt
import json
import math

import duckdb

TABLES = ["cart_messages", "order_messages", "delivery_messages", "product_catalog", "store_locations"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items() if x is not None))
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return norm(json.loads(v), digits)
        except ValueError:
            return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(df, digits=6):
    return sorted((norm(tuple(r), digits) for r in df.collect()), key=_key)


def sql_rows(con, sql, digits=6):
    return sorted((norm(tuple(r), digits) for r in con.execute(sql).fetchall()), key=_key)
