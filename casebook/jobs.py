"""Runnable jobs: one function per analysis, taking ``(spark, root)``.

``root`` is the folder holding the raw extracts (``<table>.parquet``).  Each
job reads only the tables it needs, with their declared schemas, and returns
the result DataFrame without collecting it.  Jobs that store tables write
below ``casebook.session.output_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import hashlib
from functools import reduce

from casebook import refresh
from casebook.operators.checks import check_not_null as _check_not_null
from casebook.operators.checks import check_unique as _check_unique
from casebook.operators.checks import dedup_rows
from casebook.operators.profile import profile, profile_sql
from casebook.operators.sketches import DailyDistinct
from casebook.operators.upkeep import month_end_balances
from casebook.plans import (
    allocation,
    arrivals,
    baskets,
    catalog,
    customers,
    learning,
    ledger,
    marketing,
    models,
    moves,
    products,
    reports,
    revisions,
    survival,
    transactions,
    trends,
)
from casebook.session import output_path
from casebook.sources import loaders, tables
from casebook.sources.sinks import export_csv as _export_csv
from casebook.sources.schemas import SCHEMAS
from casebook.sources.sinks import read_table_at, write_table
from casebook.sources.tables import read_table
from casebook.streaming import jobs as streams
from casebook.streaming.sources import stream_table


def _stays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "node_stays")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_entries")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_lines")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def _source_tag(root):
    return hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]


def _output(spark, root, *parts):
    """A folder for results of the extracts below ``root``, apart from those of other extracts."""
    return output_path(spark, *parts, _source_tag(root))


# Inspections of the loaded data.

def bank_node_row_count(spark, root):
    return tables.node_row_count(_stays(spark, root))


def bank_transactions_scan(spark, root):
    return tables.transactions_scan(_ledger(spark, root))


def bank_regions_scan(spark, root):
    return tables.regions_scan(read_table(spark, root, "bank_regions"))


# Bank: node allocation.

def bank_unique_nodes(spark, root):
    return allocation.unique_nodes(_stays(spark, root))


def bank_nodes_per_region(spark, root):
    return allocation.nodes_per_region(_stays(spark, root))


def bank_customers_per_region(spark, root):
    return allocation.customers_per_region(_stays(spark, root))


def bank_avg_reallocation_days(spark, root):
    return allocation.avg_reallocation_days(_stays(spark, root))


def bank_reallocation_percentiles(spark, root):
    return allocation.reallocation_percentiles(_stays(spark, root))


def bank_node_tenure(spark, root):
    """Stored tenure table, the shared input of the reallocation analyses."""
    return _stored(spark, root, allocation.node_tenure(_stays(spark, root)), "models", "node_tenure")


def bank_current_allocation(spark, root):
    return allocation.current_allocation(_stays(spark, root))


def bank_allocation_as_of(spark, root):
    return allocation.allocation_as_of(_stays(spark, root))


def bank_node_utilisation(spark, root):
    return allocation.node_utilisation(_stays(spark, root))


def bank_node_transitions(spark, root):
    return allocation.node_transitions(_stays(spark, root))


def bank_region_summary(spark, root):
    return allocation.region_summary(_stays(spark, root), read_table(spark, root, "bank_regions"))


def bank_node_deposit_volume(spark, root):
    return allocation.node_deposit_volume(_stays(spark, root), _ledger(spark, root))


def bank_customer_profile(spark, root):
    return allocation.customer_profile(_stays(spark, root), _ledger(spark, root))


def bank_region_monthly_balance(spark, root):
    return allocation.region_monthly_balance(_stays(spark, root), _ledger(spark, root))


def approx_customers_per_region(spark, root):
    return allocation.approx_customers_per_region(_stays(spark, root))


def approx_reallocation_percentiles(spark, root):
    return allocation.approx_reallocation_percentiles(_stays(spark, root))


# Bank: ledger.

def bank_totals_by_type(spark, root):
    return ledger.totals_by_type(_ledger(spark, root))


def bank_avg_deposits(spark, root):
    return ledger.avg_deposits(_ledger(spark, root))


def bank_monthly_active_customers(spark, root):
    return ledger.monthly_active_customers(_ledger(spark, root))


def bank_closing_balance(spark, root):
    return ledger.closing_balance(_ledger(spark, root))


def bank_balance_growth_rate(spark, root):
    return ledger.balance_growth_rate(_ledger(spark, root))


def bank_closing_balance_filled(spark, root):
    return ledger.closing_balance_filled(_ledger(spark, root))


def bank_customer_growth_share(spark, root):
    return ledger.customer_growth_share(_ledger(spark, root))


def bank_daily_balance(spark, root):
    return ledger.daily_balance(_ledger(spark, root))


def bank_balance_moving_average(spark, root):
    return ledger.balance_moving_average(_ledger(spark, root))


# Retail: sales and transactions.

def retail_sales_totals(spark, root):
    return transactions.sales_totals(_lines(spark, root))


def retail_unique_transactions(spark, root):
    return transactions.unique_transactions(_lines(spark, root))


def retail_avg_basket_size(spark, root):
    return transactions.avg_basket_size(_lines(spark, root))


def retail_revenue_quartiles(spark, root):
    return transactions.revenue_quartiles(_lines(spark, root))


def retail_avg_discount(spark, root):
    return transactions.avg_discount(_lines(spark, root))


def retail_member_split(spark, root):
    return transactions.member_split(_lines(spark, root))


def retail_member_avg_revenue(spark, root):
    return transactions.member_avg_revenue(_lines(spark, root))


def retail_transaction_facts(spark, root):
    """Stored one-row-per-transaction summary table."""
    return _stored(spark, root, transactions.transaction_facts(_lines(spark, root)), "models", "transaction_facts")


def retail_daily_sales(spark, root):
    return transactions.daily_sales(_lines(spark, root))


def approx_revenue_quartiles(spark, root):
    return transactions.approx_revenue_quartiles(_lines(spark, root))


# Retail: products.

def retail_top_products(spark, root):
    return products.top_products(_lines(spark, root), _catalog(spark, root))


def retail_segment_totals(spark, root):
    return products.level_totals(_lines(spark, root), _catalog(spark, root), "segment_name")


def retail_category_totals(spark, root):
    return products.level_totals(_lines(spark, root), _catalog(spark, root), "category_name")


def retail_segment_best_seller(spark, root):
    return products.level_best_seller(_lines(spark, root), _catalog(spark, root), "segment_name")


def retail_category_best_seller(spark, root):
    return products.level_best_seller(_lines(spark, root), _catalog(spark, root), "category_name")


def retail_segment_revenue_share(spark, root):
    return products.segment_revenue_share(_lines(spark, root), _catalog(spark, root))


def retail_category_revenue_share(spark, root):
    return products.category_revenue_share(_lines(spark, root), _catalog(spark, root))


def retail_segment_share_of_category(spark, root):
    return products.segment_share_of_category(_lines(spark, root), _catalog(spark, root))


def retail_product_share_of_segment(spark, root):
    return products.product_share_of_segment(_lines(spark, root), _catalog(spark, root))


def retail_product_penetration(spark, root):
    return products.product_penetration(_lines(spark, root), _catalog(spark, root))


def retail_distinct_penetration(spark, root):
    return products.distinct_penetration(_lines(spark, root), _catalog(spark, root))


def retail_top_combinations(spark, root):
    return products.top_combinations(_lines(spark, root), _catalog(spark, root))


def retail_revenue_rollup(spark, root):
    return products.revenue_rollup(_lines(spark, root), _catalog(spark, root))


def retail_price_audit(spark, root):
    return products.price_audit(_lines(spark, root), _catalog(spark, root))


def retail_member_segment_matrix(spark, root):
    return products.member_segment_matrix(_lines(spark, root), _catalog(spark, root))


def approx_product_penetration(spark, root):
    return products.approx_product_penetration(_lines(spark, root), _catalog(spark, root))


def approx_top_products(spark, root):
    return products.approx_top_products(_lines(spark, root))


# Retail: baskets.

def retail_product_pair_counts(spark, root):
    return baskets.product_pair_counts(_lines(spark, root), _catalog(spark, root))


def retail_top_triples_any_basket(spark, root):
    return baskets.top_triples_any_basket(_lines(spark, root), _catalog(spark, root))


def retail_association_rules(spark, root):
    return baskets.association_rules(_lines(spark, root), _catalog(spark, root))


def retail_frequent_itemsets(spark, root):
    return baskets.frequent_itemsets(_lines(spark, root), _catalog(spark, root))


# Product dimension.

def catalog_rebuild(spark, root):
    """Stored product dimension, rebuilt from the hierarchy and the price list."""
    rebuilt = catalog.rebuild_catalog(read_table(spark, root, "product_tree"), read_table(spark, root, "style_prices"))
    return _stored(spark, root, rebuilt, "models", "product_catalog")


def catalog_price_drift(spark, root):
    return catalog.price_drift(_catalog(spark, root), read_table(spark, root, "style_prices"))


# Validated loads.

def load_node_stays(spark, root):
    return loaders.load_node_stays(
        _stays(spark, root), read_table(spark, root, "bank_regions"), _output(spark, root, "loads", "node_stays")
    )


def load_ledger_entries(spark, root):
    return loaders.load_ledger_entries(_ledger(spark, root), _output(spark, root, "loads", "ledger_entries"))


def ledger_repair(spark, root):
    """Load the ledger and bring back the quarantined entries whose type is only misspelt."""
    load_ledger_entries(spark, root)
    return loaders.repair_ledger_entries(spark, _output(spark, root, "loads", "ledger_entries"))


def load_product_catalog(spark, root):
    return loaders.load_product_catalog(_catalog(spark, root), _output(spark, root, "loads", "product_catalog"))


def load_basket_lines(spark, root):
    return loaders.load_basket_lines(_lines(spark, root), _output(spark, root, "loads", "basket_lines"))


RAW_TABLES = ("bank_regions", "node_stays", "ledger_entries", "product_catalog", "product_tree", "style_prices", "basket_lines")


def raw_tables_profile(spark, root):
    """Every column of the raw extracts: missing, distinct, smallest, largest and most common values."""
    return reduce(DataFrame.unionByName, (profile(read_table(spark, root, name), name) for name in RAW_TABLES))


# Clean copies and late arrivals.

def _stored(spark, root, df, *parts):
    path = _output(spark, root, *parts)
    write_table(df, path)
    return read_table_at(spark, path, df.schema)


def ledger_dedup(spark, root):
    return _stored(spark, root, dedup_rows(_ledger(spark, root)), "clean", "ledger_entries")


def basket_lines_dedup(spark, root):
    return _stored(spark, root, dedup_rows(_lines(spark, root)), "clean", "basket_lines")


def ledger_late_entries(spark, root):
    return arrivals.split_late_entries(_ledger(spark, root), _output(spark, root, "arrivals", "ledger_entries"))


def retail_late_baskets(spark, root):
    return arrivals.split_late_baskets(_lines(spark, root), _output(spark, root, "arrivals", "basket_lines"))


# Staging views, exports and column tests.

def stg_sales(spark, root):
    return models.stg_sales(spark, root)


def stg_product_details(spark, root):
    return models.stg_product_details(spark, root)


def export_csv(spark, root):
    return _export_csv(_catalog(spark, root), _output(spark, root, "exports", "product_catalog"))


def check_unique(spark, root):
    return _check_unique(_catalog(spark, root), "product_id")


def check_not_null(spark, root):
    return _check_not_null(_lines(spark, root), "txn_id")


def model_build_run(spark, root, is_test_run=True):
    built = models.build_models(spark, root, _output(spark, root, "models", "model_union_table"), is_test_run)
    rows = [(m.model, m.kind, m.row_count) for m in built]
    return spark.createDataFrame(rows, "model string, kind string, row_count long")


def model_test_run(spark, root):
    """Failures of every column test declared on the models, whose failing rows are stored."""
    built = models.build_models(spark, root, _output(spark, root, "models", "model_union_table"), is_test_run=False)
    rows = models.store_model_tests(built, _output(spark, root, "model_tests"))
    return spark.createDataFrame(rows, "model string, column_name string, test string, failures long, status string")


# Customers and sales over time.

def bank_customer_base_growth(spark, root):
    return customers.customer_base_growth(_ledger(spark, root))


def bank_data_allocation(spark, root):
    return customers.data_allocation(_ledger(spark, root))


def bank_allocation_conflicts(spark, root):
    return customers.allocation_conflicts(_stays(spark, root))


def bank_stay_survival(spark, root):
    return survival.stay_survival(_stays(spark, root))


def bank_frequent_node_paths(spark, root):
    return moves.frequent_node_paths(_stays(spark, root))


def bank_long_run_nodes(spark, root):
    return moves.long_run_nodes(_stays(spark, root))


def bank_unusual_days(spark, root):
    return ledger.unusual_days(_ledger(spark, root))


def bank_balance_versions(spark, root):
    return revisions.balance_versions(_ledger(spark, root))


def approx_active_customers(spark, root):
    """Active customers of the last 1, 7 and 30 days, from stored daily sketches that this run brings up to date."""
    sketches = DailyDistinct(spark, _output(spark, root, "sketches", "active_customers"))
    sketches.add(_ledger(spark, root), "txn_date", "customer_id")
    return sketches.trailing([1, 7, 30]).toDF("activity_date", "customers_1_day", "customers_7_days", "customers_30_days")


def retail_financial_report(spark, root):
    """The monthly report, exported as CSV and read back."""
    report = trends.financial_report(_lines(spark, root), _catalog(spark, root))
    return _export_csv(report, _output(spark, root, "exports", "financial_report"), verify=False)


def retail_sales_trend(spark, root):
    return trends.sales_trend(_lines(spark, root))


def retail_demand_shifts(spark, root):
    return trends.demand_shifts(_lines(spark, root))


def retail_hierarchy_sales(spark, root):
    return trends.hierarchy_sales(read_table(spark, root, "product_tree"), _catalog(spark, root), _lines(spark, root))


# Marketing.

def event_funnel(spark, root):
    return marketing.funnel(read_table(spark, root, "events"))


def event_daily_activity(spark, root):
    return marketing.daily_activity(read_table(spark, root, "events"))


def event_sessions(spark, root):
    """Sessions from the events read as a stream; those of the stored table at once are saved beside them."""
    _stored(spark, root, marketing.sessions(read_table(spark, root, "events")), "models", "event_sessions")
    events = stream_table(spark, root, "events")
    return streams.event_sessions(spark, events, _stream_base(spark, "event_sessions", root))


# Case-study reports.

BANK_ANALYSES = (
    "bank_unique_nodes", "bank_nodes_per_region", "bank_customers_per_region",
    "bank_avg_reallocation_days", "bank_reallocation_percentiles", "bank_totals_by_type",
    "bank_avg_deposits", "bank_monthly_active_customers", "bank_closing_balance",
    "bank_balance_growth_rate",
)
RETAIL_ANALYSES = (
    "retail_sales_totals", "retail_unique_transactions", "retail_avg_basket_size",
    "retail_revenue_quartiles", "retail_avg_discount", "retail_member_split",
    "retail_member_avg_revenue", "retail_top_products", "retail_segment_totals",
    "retail_segment_best_seller", "retail_category_totals", "retail_category_best_seller",
    "retail_segment_revenue_share", "retail_segment_share_of_category",
    "retail_category_revenue_share", "retail_product_penetration", "retail_top_combinations",
)


def _report(spark, root, names, folder):
    analyses = {name: (lambda n=name: globals()[n](spark, root)) for name in names}
    return reports.save_analyses(spark, analyses, _output(spark, root, "reports", folder))


def bank_case_study_report(spark, root):
    return _report(spark, root, BANK_ANALYSES, "bank")


def retail_case_study_report(spark, root):
    return _report(spark, root, RETAIL_ANALYSES, "retail")


def full_refresh_run(spark, root, run_id=None, is_test_run=True):
    """Rebuild every output from the raw extracts; see ``casebook.refresh``."""
    run_id = run_id or refresh.new_run_id()
    refresh.log.info("run id %s; pass it again to finish a stopped run", run_id)
    count = refresh.count_rows
    built: dict = {}

    def build():
        built["models"] = models.build_models(
            spark, root, _output(spark, root, "models", "model_union_table"), is_test_run
        )
        if any(m.frame is None for m in built["models"]):
            raise refresh.StepFailed("a model failed")
        return next(m.row_count for m in built["models"] if m.model == "model_union_table")

    def test():
        if "models" not in built:
            built["models"] = models.build_models(
                spark, root, _output(spark, root, "models", "model_union_table"), is_test_run
            )
        failing = [t for t in models.test_models(built["models"]) if t[3] != 0]
        if failing:
            raise refresh.StepFailed(f"failing column tests: {failing}")
        return 0

    def report(fn):
        return lambda: count_written(fn(spark, root))

    def count_written(result):
        return sum(r["row_count"] for r in result.collect())

    steps = [
        refresh.Step("load_node_stays", lambda: count(load_node_stays(spark, root))),
        refresh.Step("load_ledger_entries", lambda: count(load_ledger_entries(spark, root))),
        refresh.Step("load_product_catalog", lambda: count(load_product_catalog(spark, root))),
        refresh.Step("load_basket_lines", lambda: count(load_basket_lines(spark, root))),
        refresh.Step("model_build_run", build, ("load_basket_lines", "load_product_catalog")),
        refresh.Step("model_test_run", test, ("model_build_run",)),
        refresh.Step("bank_case_study_report", report(bank_case_study_report)),
        refresh.Step("retail_case_study_report", report(retail_case_study_report)),
    ]
    return refresh.run_steps(spark, steps, output_path(spark, "refresh", run_id))


# Streaming jobs: each run processes the extract's available files and stops.

def _stream_base(spark, name, root):
    return output_path(spark, "streams", name, _source_tag(root))


def ledger_stream_type_totals(spark, root):
    base = _stream_base(spark, "ledger_type_totals", root)
    return streams.type_totals(spark, stream_table(spark, root, "ledger_entries"), base)


def ledger_stream_closing_balance(spark, root):
    base = _stream_base(spark, "ledger_closing_balance", root)
    return streams.closing_balance(spark, stream_table(spark, root, "ledger_entries"), base)


def retail_stream_product_totals(spark, root):
    base = _stream_base(spark, "retail_product_totals", root)
    return streams.product_totals(spark, stream_table(spark, root, "basket_lines"), base)


def retail_stream_dedup_lines(spark, root):
    base = _stream_base(spark, "retail_dedup_lines", root)
    return streams.dedup_lines(spark, stream_table(spark, root, "basket_lines"), base)


def retail_stream_hourly_revenue(spark, root):
    base = _stream_base(spark, "retail_hourly_revenue", root)
    return streams.hourly_revenue(spark, stream_table(spark, root, "basket_lines"), base)


def closing_balance_incremental(spark, root):
    """Deliver every daily ledger load to the stored month-end balances, which takes up new and changed ones."""
    balances = month_end_balances(spark, _output(spark, root, "incremental", "closing_balance"))
    balances.deliver(_ledger(spark, root))
    return balances.read()


# Models.

def member_propensity_model(spark, root):
    return learning.member_propensity(_lines(spark, root), _catalog(spark, root))


def bank_customer_segments(spark, root):
    return learning.customer_segments(_stays(spark, root), _ledger(spark, root))


def bank_balance_forecast(spark, root):
    return learning.balance_forecast(_ledger(spark, root))


def _report_sql(names, sql_by_name):
    parts = [
        f"SELECT '{name}' AS analysis, CAST((SELECT count(*) FROM ({sql_by_name[name]}) AS q) AS BIGINT) AS row_count"
        for name in names
    ]
    return "\nUNION ALL\n".join(parts)


# DuckDB oracle SQL of the two reports: each analysis with its row count.
BANK_CASE_STUDY_REPORT_SQL = _report_sql(
    BANK_ANALYSES,
    {
        "bank_unique_nodes": allocation.UNIQUE_NODES_SQL,
        "bank_nodes_per_region": allocation.NODES_PER_REGION_SQL,
        "bank_customers_per_region": allocation.CUSTOMERS_PER_REGION_SQL,
        "bank_avg_reallocation_days": allocation.AVG_REALLOCATION_DAYS_SQL,
        "bank_reallocation_percentiles": allocation.REALLOCATION_PERCENTILES_SQL,
        "bank_totals_by_type": ledger.TOTALS_BY_TYPE_SQL,
        "bank_avg_deposits": ledger.AVG_DEPOSITS_SQL,
        "bank_monthly_active_customers": ledger.MONTHLY_ACTIVE_CUSTOMERS_SQL,
        "bank_closing_balance": ledger.CLOSING_BALANCE_SQL,
        "bank_balance_growth_rate": ledger.BALANCE_GROWTH_RATE_SQL,
    },
)
RETAIL_CASE_STUDY_REPORT_SQL = _report_sql(
    RETAIL_ANALYSES,
    {
        "retail_sales_totals": transactions.SALES_TOTALS_SQL,
        "retail_unique_transactions": transactions.UNIQUE_TRANSACTIONS_SQL,
        "retail_avg_basket_size": transactions.AVG_BASKET_SIZE_SQL,
        "retail_revenue_quartiles": transactions.REVENUE_QUARTILES_SQL,
        "retail_avg_discount": transactions.AVG_DISCOUNT_SQL,
        "retail_member_split": transactions.MEMBER_SPLIT_SQL,
        "retail_member_avg_revenue": transactions.MEMBER_AVG_REVENUE_SQL,
        "retail_top_products": products.TOP_PRODUCTS_SQL,
        "retail_segment_totals": products.SEGMENT_TOTALS_SQL,
        "retail_segment_best_seller": products.SEGMENT_BEST_SELLER_SQL,
        "retail_category_totals": products.CATEGORY_TOTALS_SQL,
        "retail_category_best_seller": products.CATEGORY_BEST_SELLER_SQL,
        "retail_segment_revenue_share": products.SEGMENT_REVENUE_SHARE_SQL,
        "retail_segment_share_of_category": products.SEGMENT_SHARE_OF_CATEGORY_SQL,
        "retail_category_revenue_share": products.CATEGORY_REVENUE_SHARE_SQL,
        "retail_product_penetration": products.PRODUCT_PENETRATION_SQL,
        "retail_top_combinations": products.TOP_COMBINATIONS_SQL,
    },
)

# DuckDB oracle SQL of the profile of the raw extracts; instants are given in UTC.
RAW_TABLES_PROFILE_SQL = "\nUNION ALL\n".join(profile_sql(name, SCHEMAS[name].fieldNames()) for name in RAW_TABLES)
