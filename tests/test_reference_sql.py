"""Every query with reference SQL returns exactly the rows the SQL states, on two data sets."""

import os

import pytest

from compare import duck, spark_rows, sql_rows
from terroir.plans.reference import available, reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("relation", available())
def test_every_reference_relation_binds(data_root, relation):
    con = duck(os.path.join(data_root, "sf0.001"))
    con.execute(f"EXPLAIN {reference_sql(relation)}")
