import duckdb
import pytest

from hourlake.plans import jobs
from hourlake.reference_sql import reference_sql
from helpers import assert_same_rows, rows_of

TABLES = ("payloads", "locations", "hourly_variables", "fetch_runs")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    expected = _duck(path).execute(reference_sql()[name]).fetchall()
    got = rows_of(getattr(jobs, name)(spark, path))
    assert_same_rows(got, [tuple(r) for r in expected])
