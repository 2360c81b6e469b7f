"""Every named query against its SQL statement, on a mid-size snapshot and
on the small snapshot with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.oracle_cases import CASES

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, connections, name, folder):
    fn, sql = CASES[name]
    path = os.path.join(data_root(), folder)
    assert_same(fn(spark, path), sql, path, connections[folder])
