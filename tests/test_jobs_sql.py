"""Jobs whose result SQL can state, compared with that SQL."""

import glob
import os

import duckdb
import pytest

from telemark import jobs, jobs_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in vars(jobs_sql) if n.isupper()])
def test_job_equals_sql(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path).removesuffix('.parquet')} AS SELECT * FROM '{path}'")

    def comparable(rows):
        return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row) for row in rows), key=repr)

    got = getattr(jobs, name.lower())(spark, folder).collect()
    assert comparable(got) == comparable(con.execute(getattr(jobs_sql, name)).fetchall())
