"""Every ready-to-run job returns the rows its SQL statement states, on the
regular test tables and on the small tables with nulls, repeats and repeated
keys."""

from __future__ import annotations

import pytest

from campaignkit.plans import expected_sql, queries

from table_checks import assert_same_rows, duck_for

JOBS = sorted(n[: -len("_job")] for n in dir(queries) if n.endswith("_job"))
CHECKED = [n for n in JOBS if n in expected_sql.EXPECTED_SQL]


# An estimate, checked against exact counts within its error bound, and jobs
# that pick or search step by step, checked against plain Python.
WITHOUT_SQL = {"approx_campaign_reach"}


def test_every_exact_job_has_a_statement():
    assert set(JOBS) - set(expected_sql.EXPECTED_SQL) == WITHOUT_SQL


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(queries, f"{name}_job")(spark, sf001)
    assert_same_rows(df, duck_for(sf001), expected_sql.EXPECTED_SQL[name])


# On the odd tables one look-back campaign is listed under two channels, so its
# funnel has two rows for one key and the performance upsert must fail.
AMBIGUOUS_ON_ODD = {"merge_performance", "refresh_performance"}
ODD_SAFE = [n for n in CHECKED if n not in AMBIGUOUS_ON_ODD]


@pytest.mark.parametrize("name", sorted(AMBIGUOUS_ON_ODD))
def test_ambiguous_funnel_rows_fail_the_upsert(spark, odd, name):
    with pytest.raises(Exception, match="several batch rows"):
        getattr(queries, f"{name}_job")(spark, odd).collect()


@pytest.mark.parametrize("name", ODD_SAFE)
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    df = getattr(queries, f"{name}_job")(spark, odd)
    assert_same_rows(df, duck_for(odd), expected_sql.EXPECTED_SQL[name])
