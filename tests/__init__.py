"""Library tests. Set TEST_DATA_DIR to the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""

import pytest

pytest.register_assert_rewrite("tests.support")
