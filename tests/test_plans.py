"""Shape of the physical plans: no Python in the hot path, no cartesian products, one attribute scan."""

import contextlib
import io

import pytest

from sharescope import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "policy_exposure", "exposure_report", "acl_exposure", "policy_exposure_by_owner",
    "exposure_summary", "access_edges", "effective_grants",
])
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_policy_findings_scan_attributes_once_with_pushed_filters(spark, sf001):
    plan = _plan(jobs.policy_exposure(spark, sf001))
    scans = [line for line in plan.splitlines() if "resource_attribute" in line and "Scan" in line]
    assert len(scans) == 1
    assert "EqualTo(attr_name,Policy)" in scans[0] and "EqualTo(type,Metadata)" in scans[0]


def test_resource_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.policy_exposure(spark, sf001))
    resource_scan = [line for line in plan.splitlines() if "resource.parquet" in line][0]
    assert "region" not in resource_scan and "provider_account_id" not in resource_scan
