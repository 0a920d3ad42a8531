"""The report run and the warehouse's retention run."""

from __future__ import annotations

import frames
from cartlens import jobs


def test_reports_hold_what_each_query_returns(spark):
    folder = frames.data_dir("odd")
    counts = {r.report: r.row_count for r in jobs.sales_reports_refresh(spark, folder).collect()}
    assert len(counts) == 13
    assert counts == {name: getattr(jobs, name)(spark, folder).count() for name in counts}
