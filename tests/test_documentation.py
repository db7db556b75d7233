"""Check that every query and report is listed in the documentation."""

from __future__ import annotations

from pathlib import Path

import pytest

from oreline.report_menu import REPORTS
from tests.catalogue import QUERIES


@pytest.mark.parametrize(
    ("page", "names"),
    [("README.md", [*REPORTS]), ("docs/catalogue.md", [*QUERIES, *REPORTS])],
)
def test_all_queries_and_reports_are_documented(page, names):
    text = (Path(__file__).parent.parent / page).read_text()
    assert [name for name in names if f"`{name}`" not in text] == []
