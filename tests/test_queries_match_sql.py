"""Every pipeline and invoice query with stated SQL matches it on the sf0.01 tables."""

import pytest

from larder.plans import jobs, tables
from larder.plans.oracles import oracle_queries
from tests.helpers import assert_same

JSON_COLUMNS = ("items", "planning_information")


def job(name):
    return getattr(jobs, name, None) or getattr(tables, name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, con, sf001, name):
    df = job(name)(spark, sf001)
    assert_same(df, con, oracle_queries()[name], JSON_COLUMNS)
