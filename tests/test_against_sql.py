"""Every query with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from tests.oracle import compare
from tests.registry import CHECKED

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_sql(spark, root, folder, name):
    data_dir = os.path.join(root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    job, sql = CHECKED[name]
    problems = compare(job(spark, data_dir), data_dir, sql)
    assert not problems, "\n".join(problems)
