"""Every job that has a SQL statement beside its code must return the same rows."""

import pytest

from courtside import jobs
from courtside.plans import statements
from tests.oracle import assert_same, duck

NAMES = sorted(statements())


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, cons, name, folder_name):
    folder, con = cons[folder_name]
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, statements()[name])
