"""Plan shapes that matter at scale: pushed filters, pruned columns, no Python stages, no nested loops."""

import pytest

from terrane.plans import access, federation, geo, masking, tokens


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tenant_filter_reaches_the_scan(spark, root):
    plan = _plan(access.tenant_filter(spark, root))
    assert "PushedFilters: [IsNotNull(tenant_id), EqualTo(tenant_id," in plan


def test_projection_is_pruned_at_the_scan(spark, root):
    plan = _plan(masking.mask_email(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:string,region_code:string,email:string>" in scan


@pytest.mark.parametrize("job", [masking.mask_table, masking.anonymize_snapshot, tokens.tokenize_digits,
                                 federation.federated_user_count, geo.lookup_asn])
def test_no_python_stage(spark, root, job):
    plan = _plan(job(spark, root))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_range_lookup_is_a_broadcast_equi_join(spark, root):
    plan = _plan(geo.lookup_asn(spark, root))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
