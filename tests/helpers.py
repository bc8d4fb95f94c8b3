import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def spark_rows(df):
    return rows(tuple(r) for r in df.collect())


def duckdb_rows(folder, sql, tables):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return rows(con.execute(sql).fetchall())
