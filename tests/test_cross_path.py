"""Reports over both paths."""

import pytest

from shoplake.plans import cross_path
from shoplake.sources import events


@pytest.mark.parametrize("report", ["path_divergence", "reject_reason_summary"])
def test_lines_are_parsed_once_for_both_paths(spark, data_dir, monkeypatch, report):
    parses, members = [], events._members
    monkeypatch.setattr(events, "_members", lambda line: parses.append(1) or members(line))
    assert getattr(cross_path, report)(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(parses) == 1
