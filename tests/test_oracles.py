"""Jobs whose results plain SQL can state, compared with the reference SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from quadcdc import jobs, oracles
from tests.conftest import rows

PAIRS = [
    (oracles.PARTITION_OF_KEYS, jobs.partition_of),
    (oracles.PUBLIC_URL_OF_ROUTABLE_KEYS, jobs.external_iri),
    (oracles.DATA_PATH_OF_ROUTABLE_MESSAGES, jobs.route_storage),
    (oracles.BASE_URL_OF_ROUTABLE_MESSAGES, jobs.route_base_url),
    (oracles.PARTITION_SETTING_PROBLEMS, jobs.validate_partition_settings),
    (oracles.CHANGE_MESSAGE_TAGS, jobs.tag_changes),
    (oracles.EARLIEST_MESSAGE_PER_KEY, jobs.coalesce_per_key),
    (oracles.EARLIEST_MESSAGE_PER_KEY_AND_SECOND, jobs.coalesce_tumbling),
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("topic_messages", "journals", "partition_settings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    out = set()
    for r in result.fetchall():
        out.add(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return names, out


@pytest.mark.parametrize("sql,job", PAIRS, ids=[p[1].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, sql, job):
    folder = request.getfixturevalue(which)
    names, want = duck(folder, sql)
    got = rows(job(spark, folder), *names)
    assert got == want
