"""Tests for dealhouse."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
