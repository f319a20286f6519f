"""Every query with an independent SQL statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from civic_metrics import jobs
from civic_metrics.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    result = getattr(jobs, name)(spark, path)
    assert_same_rows(result, reference_sql(name), path)
