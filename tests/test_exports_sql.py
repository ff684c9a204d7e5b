"""Export-batch jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from pledgeflow.plans import exports
from tests.support import duck_rows, same_multiset, spark_rows

CASES = {
    "repeated_update_rows": (exports.repeated_update_rows, exports.REPEATED_UPDATE_ROWS_SQL),
    "conflicting_versions": (exports.conflicting_versions, exports.CONFLICTING_VERSIONS_SQL),
    "late_update_rows": (exports.late_update_rows, exports.LATE_UPDATE_ROWS_SQL),
    "label_variants": (exports.label_variants, exports.LABEL_VARIANTS_SQL),
    "campaign_progress": (exports.campaign_progress, exports.CAMPAIGN_PROGRESS_SQL),
    "reconcile_batches": (exports.reconcile_batches, exports.RECONCILE_BATCHES_SQL),
    "gate_update_batches": (exports.gate_update_batches, exports.GATE_UPDATE_BATCHES_SQL),
    "campaign_history": (exports.campaign_history, exports.CAMPAIGN_HISTORY_SQL),
    "merge_campaign_updates": (exports.merge_campaign_updates, exports.MERGE_CAMPAIGN_UPDATES_SQL),
    "current_outcomes_by_category": (exports.current_outcomes_by_category,
                                     exports.CURRENT_OUTCOMES_BY_CATEGORY_SQL),
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_export_job_matches_reference_sql(spark, name, which, sf_small, odd_dir, duck_small, duck_odd):
    job, sql = CASES[name]
    data_dir, con = (sf_small, duck_small) if which == "small" else (odd_dir, duck_odd)
    df = job(spark, data_dir)
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    ok, diff = same_multiset(spark_rows(df), expected)
    assert ok, diff
