"""Feedback refresh: gate, publish order, crash recovery, and a second run exporting nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from triagekit.schemas import DATASET, TICKETS

NOW = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _tickets(spark, eligible: int):
    rows = []
    for i in range(eligible):
        rows.append((f"e{i}", "VPN", "Low", None, "Network", 0.5, "Network", "Production", NOW, NOW, False))
    rows.append(("n1", "VPN", "Low", "d", "Network", 0.5, "Access", "Production", NOW, NOW, None))
    rows.append(("u1", "VPN", "Low", "d", "Network", 0.5, "Access", "Production", NOW, NOW, True))
    rows.append(("p1", "VPN", "Low", "d", "Network", 0.5, None, "Production", NOW, None, False))
    return spark.createDataFrame(rows, TICKETS)


def test_validated_dataset_is_published_with_its_findings(spark, scratch):
    from triagekit.plans.datasets import dataset_store, publish_validated, report_store

    # Made-up rows: one clean, one with an unknown category.
    rows = [("1", "Hardware", "s", "Low", "d", "Synthetic"), ("2", "Printers", "s", "Low", "d", "Synthetic")]
    df = spark.createDataFrame(rows, DATASET)
    with pytest.raises(ValueError):
        publish_validated(f"{scratch}/strict", spark, df, fail_on_error=True)
    assert dataset_store(spark, f"{scratch}/strict").current_version() is None
    version, findings = publish_validated(f"{scratch}/lenient", spark, df)
    assert [r["rule"] for r in findings.collect()] == ["category"]
    assert dataset_store(spark, f"{scratch}/lenient").current_version() == version
    assert report_store(spark, f"{scratch}/lenient").current_version() == version
