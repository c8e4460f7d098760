"""Physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfscope.jobs.reports import build_all_reports
from shelfscope.operators.brand_extracts import brand_reviews
from shelfscope.operators.cleaning import filter_years
from shelfscope.operators.families import device_members, family_reviews
from shelfscope.operators.graphs import shortest_paths
from shelfscope.plans import audience, cleaning, market, opinions, reports
from shelfscope.plans.catalog import public_functions
from shelfscope.sources.tables import read_products, read_reviews
from tests.support import catalog, make_dated_reviews, plan_of, product, review, table

QUERIES = {
    name: query
    for module in (audience, cleaning, market, opinions, reports)
    for name, query in public_functions(module).items()
}


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame written as Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_and_python_udfs(spark, odd_data, written, name):
    plans = map(plan_of, [QUERIES[name](spark, odd_data), *written])
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas", "\n".join(plans)
    )


def test_build_all_reports_materializes_only_aggregates(spark, written):
    build_all_reports(
        make_dated_reviews(spark, *[review()] * 100), catalog(spark, product())
    )
    assert written and {df.count() for df in written} == {1}


def test_dashboard_expands_rows_only_after_shuffle_by_reviewer(spark, sample_data):
    plan = plan_of(market.dashboard_totals(spark, sample_data))
    assert "Expand" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*reviewerID", plan)) == 1
    assert re.search(r"Exchange hashpartitioning\(reviewerID#\d+, \d+\)", plan)


def test_dashboard_reviewer_aggregates_do_not_group_by_filter_columns(spark, odd_data):
    plan = plan_of(market.dashboard_totals(spark, odd_data))
    grouping_keys = re.findall(r"Aggregate\(keys?=\[([^\]]*reviewerID[^\]]*)\]", plan)
    assert grouping_keys and not any("brand" in key for key in grouping_keys)


def test_shortest_paths_does_not_rewrite_visited_nodes(spark, written):
    edges = [(0, leaf) for leaf in range(1_000, 3_000)] + [
        (node, node + 1) for node in range(30)
    ]
    start_nodes = table(spark, "node int", [(0,)])
    assert (
        shortest_paths(
            start_nodes, table(spark, "source int, target int", edges)
        ).count()
        == 2_031
    )
    assert sum(df.count() for df in written if "hops" in df.columns) == 2_031


@pytest.mark.parametrize("name", public_functions(reports))
def test_reports_prune_review_text_column(spark, sample_data, name):
    assert "reviewText" not in plan_of(QUERIES[name](spark, sample_data))


@pytest.mark.parametrize(
    "name", ["clean_products", "clean_reviews", "review_sentiment"]
)
def test_row_level_queries_do_not_shuffle(spark, sample_data, name):
    assert "Exchange" not in plan_of(QUERIES[name](spark, sample_data))


def test_each_date_is_parsed_once(spark, sample_data):
    assert (
        plan_of(cleaning.reviews_for_year(spark, sample_data)).count("RLIKE(reviewTime")
        == 1
    )


def test_reviews_are_aggregated_before_joining_large_catalog(
    spark, odd_data, as_large_data
):
    plan = plan_of(reports.category_count(spark, odd_data))
    assert "Broadcast" not in plan
    assert "partial_count" in plan.partition("SortMergeJoin")[2]


def test_family_reviews_scans_reviews_once(spark, odd_tables_stored):
    products_path, reviews_path = odd_tables_stored
    members = device_members(read_products(spark, products_path))
    plan = plan_of(family_reviews(read_reviews(spark, reviews_path), members))
    assert plan.count("FileScan") == 2
    assert re.search(r"PartitionFilters: \[[^\]]*Amazon Devices", plan)


def test_filters_use_partition_pruning_and_predicate_pushdown(spark, odd_tables_stored):
    products_path, reviews_path = odd_tables_stored
    recent_reviews = filter_years(read_reviews(spark, reviews_path), 2017, 2018)
    plan = plan_of(
        brand_reviews(
            recent_reviews, read_products(spark, products_path), "Toys", "Acme"
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*reviewYear#\d+ >= 2017", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*= Toys", plan)
    assert "EqualTo(brand,Acme)" in plan
