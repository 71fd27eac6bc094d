"""Every batch job against the SQL of its expected result, on the small and the odd folders.

The odd folder holds NULLs, repeated rows and repeated keys in every column
the jobs touch.
"""

from __future__ import annotations

import pytest
from compare import diff, duckdb_result

from salesmart.jobs import batch
from salesmart.jobs.oracles import ORACLES


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_expected_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    result = getattr(batch, name)(spark, data_dir)
    problem = diff(result, duckdb_result(data_dir, ORACLES[name]))
    assert problem is None, f"{name}: {problem}"
