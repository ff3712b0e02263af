"""Every job with reference SQL returns exactly what the SQL returns, on the small
tables and on the tables with nulls, repeats and repeated keys."""

import pytest

from compare import diff, duck_rows, duck_with_tables, spark_rows
from jobs import TABLES, job
from ledgerline.plans.reference_sql import reference_queries

QUERIES = sorted(reference_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = duck_with_tables(data_dir, TABLES)
    got = spark_rows(job(name)(spark, data_dir))
    want = duck_rows(con, reference_queries()[name])
    assert got == want, diff(got, want)
