"""Small test tables and naive reference implementations for verifying the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
