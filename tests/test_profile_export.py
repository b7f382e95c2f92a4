"""The column profile against a brute-force count, and the JSON export by parsed value."""

import json

import pyarrow.parquet as pq
import pyarrow.types as pat

from courtside import jobs
from tests.oracle import duck


def _type(t):
    if pat.is_list(t):
        return "array"
    if pat.is_struct(t):
        return "struct"
    return {"int64": "bigint", "string": "string", "bool": "boolean", "double": "double"}.get(
        str(t), "timestamp" if pat.is_timestamp(t) else str(t))


def _leaves(t, prefix=()):
    for f in t:
        if pat.is_struct(f.type):
            yield from _leaves(f.type, prefix + (f.name,))
        else:
            yield prefix + (f.name,), f.type


def _get(v, path):
    for p in path:
        if v is None:
            return None
        v = v.get(p)
    return v


def _brute_profile(path, table_name):
    table = pq.read_table(path)
    rows = table.to_pylist()
    out = {}
    for f in table.schema:
        out[f.name] = (_type(f.type), len(rows), sum(r[f.name] is None for r in rows))
    meta_rows = [r["meta"] for r in rows if r["meta"] is not None]
    for p, t in _leaves(table.schema.field("meta").type):
        out["meta." + ".".join(p)] = (_type(t), len(meta_rows), sum(_get(m, p) is None for m in meta_rows))
    elements = [e for r in rows if r["data"] is not None for e in r["data"]]
    for p, t in _leaves(table.schema.field("data").type.value_type):
        out["data." + ".".join(p)] = (_type(t), len(elements), sum(_get(e, p) is None for e in elements))
    return {(table_name, k): v for k, v in out.items()}


def test_column_profile(spark, odd):
    got = {(r.table_name, r.field): (r.data_type, r.n, r.nulls)
           for r in jobs.column_profile(spark, odd).collect()}
    want = {}
    for name in ("game_pages", "stat_pages"):
        want.update(_brute_profile(f"{odd}/{name}.parquet", name))
    assert got == want
    assert got[("stat_pages", "data.player.last_name")][0] == "string"


def test_page_json_export(spark, odd):
    con = duck(odd)
    want = {}
    for table, endpoint in (("game_pages", "games"), ("stat_pages", "stats")):
        sql = f"""SELECT crawl_id, feed, page, to_json({{'data': data, 'meta': meta}})
                  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, feed, page
                                                     ORDER BY fetched_at DESC) AS rn
                        FROM {table} WHERE data IS NOT NULL AND meta IS NOT NULL) WHERE rn = 1"""
        for crawl_id, feed, page, body in con.execute(sql).fetchall():
            want[(endpoint, crawl_id, feed, page)] = json.loads(body)
    got = {(r.endpoint, r.crawl_id, r.feed, r.page): json.loads(r.body)
           for r in jobs.page_json_export(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k
    # Null fields are written as null rather than dropped.
    any_body = next(iter(got.values()))
    assert set(any_body) == {"data", "meta"}
    assert "next_page" in any_body["meta"]
