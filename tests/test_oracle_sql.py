import datetime as dt
import os

import duckdb
import pytest

from stridegrid.plans import game
from stridegrid.plans.oracle import ORACLE_SQL

TABLES = ["players", "clans", "zones", "battles", "step_syncs"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, sf):
    base = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = sorted(tuple(_norm(v) for v in r) for r in cur.fetchall())
    df = getattr(game, name)(spark, base)
    assert df.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
