"""Every job with reference SQL returns what that SQL returns, at two scales."""

from __future__ import annotations

import os

import pytest

from pagewatch import entrypoints
from pagewatch.sql import names, reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    job = getattr(entrypoints, name)
    assert_same(job(spark, root), reference_sql(name), root)
