"""Plan properties of the library's jobs: no Cartesian product, no Python evaluation, pushed filters."""

import pytest

from shoal.plans import (
    app_catalog,
    app_documents,
    app_store,
    case_mart,
    case_trends,
    census_rules,
    graph,
    locations,
    markets,
    product_docs,
    product_tables,
    profile_mart,
    reports,
    seasonal,
)
from tests.conftest import plan_text

JOBS = [
    seasonal.top_mean_ratio, seasonal.top_mean_by_point, seasonal.top_peaks, seasonal.compare_peaks,
    seasonal.low_ratio_since, seasonal.low_mean_rate, seasonal.low_mean_no_deaths, seasonal.low_mean_ratio,
    seasonal.top_mean_since, seasonal.top_two_means,
    case_mart.build_case_mart, case_mart.build_location_dimension, case_mart.duplicate_key_report,
    case_mart.profile_formats, case_mart.value_counts, case_mart.preview, case_mart.case_time_rejects,
    locations.resolve_locations, locations.repoint_facts, locations.resolve_shared_coordinates,
    locations.standardize_state_codes, locations.resolution_balance, locations.mart_key_checks,
    locations.location_crosswalk,
    reports.allocate_rate, reports.allocate_rate_chain, reports.allocate_day_total, reports.allocate_scaled_total,
    reports.allocate_raw_percent, reports.allocate_regional_rate, reports.allocate_month_total,
    reports.allocate_period_total,
    profile_mart.build_profile_mart,
    app_store.join_inner, app_store.join_left, app_store.join_right_chain, app_store.join_full, app_store.join_semi,
    app_store.join_anti, app_store.update_where, app_store.delete_where,
    app_documents.nest_app_documents, app_documents.nest_category_documents, app_documents.app_review_documents,
    app_documents.collection_group, app_documents.collection_level_counts, app_documents.collection_top_k,
    product_docs.doc_count, product_docs.doc_find_equal, product_docs.doc_find_range, product_docs.doc_find_present,
    product_docs.doc_find_in, product_docs.doc_set_field,
    graph.build_rental_graph, graph.graph_label_counts, graph.graph_scan, graph.graph_node_filter,
    graph.graph_one_hop, graph.graph_two_hop, graph.graph_has_all, graph.graph_neighborhood_filter,
    graph.graph_degree_top_k, graph.graph_detach_delete,
    app_catalog.clustered_lookup,
    markets.category_market_report, markets.neighborhood_market_report, case_trends.daily_new_cases,
    case_trends.state_case_profile, census_rules.derive_profile_rules, product_tables.build_product_tables,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cartesian_product_or_python(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", JOBS[:10], ids=[j.__name__ for j in JOBS[:10]])
def test_season_filters_reach_the_scan(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    scan = plan[plan.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):scan.index("\n", scan.index("PushedFilters"))]
    assert "StringStartsWith(source_file" in pushed and "StringEndsWith(source_file" in pushed
    read = scan[scan.index("ReadSchema"):scan.index("\n", scan.index("ReadSchema"))]
    assert "province_state" not in read and "combined_key" not in read
