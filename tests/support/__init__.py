"""Row builders, assertion helpers, synthetic data and reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
