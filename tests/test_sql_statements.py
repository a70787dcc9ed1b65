"""Capture-level jobs against the same results stated as SQL and run by DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from provenant.plans import captures

TABLES = ["capture_files", "cdm_lines", "sysdig_lines", "etw_lines"]
CASES = [
    ("capture_lines", captures.capture_lines, captures.NUMBERED_LINES_SQL),
    ("capture_pack_layout", captures.capture_pack_layout, captures.PACK_LAYOUT_SQL),
    ("capture_file_catalogue", captures.capture_file_catalogue, captures.FILE_CATALOGUE_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, data_dir, folder, name, job, sql):
    root = str(data_dir / folder)
    cols, want = _duck(root, sql)
    got = job(spark, root).collect()
    assert list(got[0].asDict()) == cols if got else True
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    got_rows = sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=key)
    want_rows = sorted((tuple(_norm(v) for v in r) for r in want), key=key)
    assert got_rows == want_rows
