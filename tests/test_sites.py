import pytest

from cuadra.plans import fulfilment, sales, sites
from tests.helpers import assert_same_as_sql

CASES = [
    (sites.run_multi_site_accounts, sites.MULTI_SITE_ACCOUNTS_SQL),
    (sites.run_reconcile_site_accounts, sites.RECONCILE_SITE_ACCOUNTS_SQL),
    (sites.run_leg_latency_by_site, sites.LEG_LATENCY_BY_SITE_SQL),
    (fulfilment.run_stock_shortage_report, fulfilment.STOCK_SHORTAGE_REPORT_SQL),
    (sales.run_flat_partitioned_hybrid_agree, sales.FLAT_PARTITIONED_HYBRID_AGREE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf0001, odd_dir, job, sql):
    for base in (sf0001, odd_dir):
        assert_same_as_sql(job(spark, base), base, sql)
