"""Every job that SQL can state returns what its plain restatement returns in DuckDB."""

import pytest
from tests.support.rows import SQL_FILES, run_reference_sql


@pytest.mark.parametrize("name", SQL_FILES)
def test_awkward_tables_give_every_comparison_something_to_compare(awkward_dir, name):
    assert run_reference_sql(name, awkward_dir)
