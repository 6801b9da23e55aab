"""Every job that has reference SQL returns the same rows as that SQL,
on a regular scale and on the copy with nulls and repeated keys."""

import pytest

from chainlake.plans import jobs
from chainlake.sql.oracles import ORACLES
from tests.compare import diff, duck
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, lake, name):
    root, con = lake
    assert diff(getattr(jobs, name)(spark, root), con, ORACLES[name]) == []
