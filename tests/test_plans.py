import pytest

from cuadra.plans import journal, loads, retail, sales
from tests.helpers import rows_of

REPORTS = [
    retail.run_top_products_city_month, retail.run_orders_per_customer, retail.run_order_line_report,
    retail.run_customer_lifetime_summary, retail.run_newest_orders_per_customer, sales.run_period_summary,
    sales.run_customer_recent_sales, sales.run_top_sellers_per_branch, sales.run_customer_yearly_sales,
    sales.run_duplicate_sale_report, journal.run_decide_transactions, journal.run_account_statement,
    loads.run_customer_change_counts,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_stay_in_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("job", [retail.run_top_products_city_month, retail.run_customer_spend_ranking,
                                 sales.run_customer_yearly_sales, journal.run_reconcile_sites],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    results = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(rows_of(job(spark, sf001)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
