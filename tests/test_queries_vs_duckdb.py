"""Every business query against its DuckDB statement, at sf0.01 and on odd rows.

The odd folder holds nulls, exact repeats, repeated keys, dirty dates and
orphan references, so it exercises what the clean data cannot.
"""

from __future__ import annotations

import pytest

from kontor import jobs
from kontor.plans import growth, kpis, marts, quality, reports, shipments
from tests.compare import assert_same

CASES = {
    "line_product_mart": (jobs.line_product_mart, marts.LINE_PRODUCT_SQL),
    "line_customer_mart": (jobs.line_customer_mart, marts.LINE_CUSTOMER_SQL),
    "sales_wide_mart": (jobs.sales_wide_mart, marts.SALES_WIDE_SQL),
    "on_order_mart": (jobs.on_order_mart, marts.ON_ORDER_SQL),
    "product_margin": (jobs.product_margin, kpis.PRODUCT_MARGIN_SQL),
    "country_sales_by_year": (jobs.country_sales_by_year, kpis.COUNTRY_SALES_BY_YEAR_SQL),
    "top_partners_expected": (jobs.top_partners_expected, kpis.TOP_PARTNERS_EXPECTED_SQL),
    "top_partners_ordered": (jobs.top_partners_ordered, kpis.TOP_PARTNERS_ORDERED_SQL),
    "partner_year_totals": (jobs.partner_year_totals, kpis.PARTNER_YEAR_TOTALS_SQL),
    "partner_year_rank": (jobs.partner_year_rank, kpis.PARTNER_YEAR_RANK_SQL),
    "yearly_top_expected": (jobs.yearly_top_expected, kpis.YEARLY_TOP_EXPECTED_SQL),
    "yearly_top_ordered": (jobs.yearly_top_ordered, kpis.YEARLY_TOP_ORDERED_SQL),
    "category_division_cost": (jobs.category_division_cost, kpis.CATEGORY_DIVISION_COST_SQL),
    "division_ordered": (jobs.division_ordered, kpis.DIVISION_ORDERED_SQL),
    "division_country_cost": (jobs.division_country_cost, kpis.DIVISION_COUNTRY_COST_SQL),
    "yearly_top_cost": (jobs.yearly_top_cost, kpis.YEARLY_TOP_COST_SQL),
    "yearly_top_unit_margin": (jobs.yearly_top_unit_margin, kpis.YEARLY_TOP_UNIT_MARGIN_SQL),
    "top_partners_profit": (jobs.top_partners_profit, kpis.TOP_PARTNERS_PROFIT_SQL),
    "avg_sale_per_transaction": (jobs.avg_sale_per_transaction, kpis.AVG_SALE_PER_TRANSACTION_SQL),
    "sales_per_customer": (jobs.sales_per_customer, kpis.SALES_PER_CUSTOMER_SQL),
    "customer_sales_rank": (jobs.customer_sales_rank, kpis.CUSTOMER_SALES_RANK_SQL),
    "top_customers_sales": (jobs.top_customers_sales, kpis.TOP_CUSTOMERS_SALES_SQL),
    "price_point_sales": (jobs.price_point_sales, growth.PRICE_POINT_SALES_SQL),
    "price_point_totals": (jobs.price_point_totals, growth.PRICE_POINT_TOTALS_SQL),
    "customer_abs_change": (jobs.customer_abs_change, growth.CUSTOMER_ABS_CHANGE_SQL),
    "customer_crossed_totals": (jobs.customer_crossed_totals, growth.CUSTOMER_CROSSED_TOTALS_SQL),
    "cohort_cumulative_growth": (jobs.cohort_cumulative_growth, growth.COHORT_CUMULATIVE_GROWTH_SQL),
    "closed_year_revenue": (jobs.closed_year_revenue, growth.CLOSED_YEAR_REVENUE_SQL),
    "year_over_year": (jobs.year_over_year, growth.YEAR_OVER_YEAR_SQL),
    "ytd_vs_last_ytd": (jobs.ytd_vs_last_ytd, growth.YTD_VS_LAST_YTD_SQL),
    "monthly_ytd_series": (jobs.monthly_ytd_series, growth.MONTHLY_YTD_SERIES_SQL),
    "sales_margin_by": (jobs.sales_margin_by, growth.SALES_MARGIN_BY_SQL),
    "overall_average_sale": (jobs.overall_average_sale, growth.OVERALL_AVERAGE_SALE_SQL),
    "monthly_demand": (jobs.monthly_demand, growth.MONTHLY_DEMAND_SQL),
    "division_year_over_year": (jobs.division_year_over_year, growth.DIVISION_YEAR_OVER_YEAR_SQL),
    "category_margin_by_year": (jobs.category_margin_by_year, growth.CATEGORY_MARGIN_BY_YEAR_SQL),
    "country_ytd_growth": (jobs.country_ytd_growth, growth.COUNTRY_YTD_GROWTH_SQL),
    "customer_retention_between_years": (jobs.customer_retention_between_years,
                                         growth.CUSTOMER_RETENTION_BETWEEN_YEARS_SQL),
    "customer_first_order_month": (jobs.customer_first_order_month,
                                   growth.CUSTOMER_FIRST_ORDER_MONTH_SQL),
    "shipped_volume_by_product": (jobs.shipped_volume_by_product,
                                  shipments.SHIPPED_VOLUME_BY_PRODUCT_SQL),
    "shipped_volume_by_customer": (jobs.shipped_volume_by_customer,
                                   shipments.SHIPPED_VOLUME_BY_CUSTOMER_SQL),
    "yearly_item_rank": (jobs.yearly_item_rank, kpis.YEARLY_ITEM_RANK_SQL),
    "yearly_product_dense_rank": (jobs.yearly_product_dense_rank, kpis.YEARLY_PRODUCT_DENSE_RANK_SQL),
    "customer_division": (jobs.customer_division, kpis.CUSTOMER_DIVISION_SQL),
    "line_shipment_pairs": (jobs.line_shipment_pairs, shipments.LINE_SHIPMENT_PAIRS_SQL),
    "order_line_pairs": (jobs.order_line_pairs, shipments.ORDER_LINE_PAIRS_SQL),
    "reconcile_order_keys": (jobs.reconcile_order_keys, quality.RECONCILE_ORDER_KEYS_SQL),
    "slice_total": (jobs.slice_total, kpis.SLICE_TOTAL_SQL),
    "product_name_avg_margin": (jobs.product_name_avg_margin, kpis.PRODUCT_NAME_AVG_MARGIN_SQL),
    "expected_revenue_by_product": (jobs.expected_revenue_by_product,
                                    kpis.EXPECTED_REVENUE_BY_PRODUCT_SQL),
    "ordered_amount_by_category": (jobs.ordered_amount_by_category,
                                   kpis.ORDERED_AMOUNT_BY_CATEGORY_SQL),
    "order_lookup": (jobs.order_lookup, kpis.ORDER_LOOKUP_SQL),
    "lines_of_products": (jobs.lines_of_products, kpis.LINES_OF_PRODUCTS_SQL),
    "narrow_product_measures": (jobs.narrow_product_measures, quality.NARROW_PRODUCT_MEASURES_SQL),
    "mart_row_counts": (jobs.mart_row_counts, quality.MART_ROW_COUNTS_SQL),
    "orphan_order_lines": (jobs.orphan_order_lines, quality.ORPHAN_ORDER_LINES_SQL),
    "ship_before_order": (jobs.ship_before_order, quality.SHIP_BEFORE_ORDER_SQL),
    "duplicate_raw_rows": (jobs.duplicate_raw_rows, quality.DUPLICATE_RAW_ROWS_SQL),
    "unparsed_dates_rows": (lambda s, d: quality.unparsed_dates(jobs.tables(s, d)),
                            quality.UNPARSED_DATES_SQL),
    "profile_raw_tables": (jobs.profile_raw_tables, quality.PROFILE_RAW_TABLES_SQL),
    "division_margin_trend": (jobs.division_margin_trend, reports.DIVISION_MARGIN_TREND_SQL),
    "product_abc_classes": (jobs.product_abc_classes, reports.PRODUCT_ABC_CLASSES_SQL),
    "open_order_backlog": (jobs.open_order_backlog, reports.OPEN_ORDER_BACKLOG_SQL),
    "shipment_lead_time": (jobs.shipment_lead_time, shipments.SHIPMENT_LEAD_TIME_SQL),
}

#: Results whose row order is part of the answer (a limit follows the sort).
ORDERED = {"top_partners_expected", "top_partners_ordered", "top_partners_profit",
           "top_customers_sales", "category_division_cost", "customer_abs_change",
           }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, name, folder):
    import os
    from tests.conftest import data_root
    path = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, path), sql, path, ordered=name in ORDERED)
