"""Graph analytics over the also-bought and also-viewed lists of the raw products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.cleaning import clean_products
from shelfscope.operators.families import device_products
from shelfscope.operators.graphs import connected_components, page_rank, shortest_paths
from shelfscope.operators.skew import balanced_join, lookup_join
from shelfscope.sources.scratch import materialize
from shelfscope.sources.sizes import materialize_unless_small


def product_graph(
    raw_products: DataFrame, list_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct asins with their `node` ids, and the distinct edges from `list_column`.

    The numeric ids preserve asin order and are much cheaper to join and group by in every step.
    """
    asins = raw_products.select("asin").dropna().distinct().orderBy("asin")
    nodes = materialize(asins.withColumn("node", F.monotonically_increasing_id()))
    adjacency_lists = raw_products.filter(F.array_size(list_column) > 0).select(
        "asin", list_column
    )
    source_nodes = materialize_unless_small(
        balanced_join(adjacency_lists, nodes, ["asin"]).drop("asin")
    )
    raw_edges = source_nodes.select("node", F.explode(list_column)).toDF(
        "source", "asin"
    )
    edges = balanced_join(raw_edges, nodes, ["asin"]).select(
        "source", F.col("node").alias("target")
    )
    return nodes, materialize(
        edges.filter(F.col("source") != F.col("target")).distinct()
    )


def also_buy_influence(raw_products: DataFrame) -> DataFrame:
    """Compute each product's in-degree and PageRank (scaled to mean 1) in the also-bought graph."""
    nodes, edges = product_graph(raw_products, "also_buy")
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("in_links")
    )
    scored_nodes = (
        page_rank(nodes, edges)
        .join(in_degrees, "node", "left")
        .fillna(0, subset="in_links")
    )
    return scored_nodes.select("asin", "in_links", "score")


def also_view_groups(raw_products: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Assign each product a competitor group: its connected component in the also-viewed graph."""
    members = materialize(
        connected_components(*product_graph(raw_products, "also_view"))
    )
    group_stats = (
        members.join(raw_reviews.groupBy("asin").count(), "asin", "left")
        .groupBy("component")
        .agg(
            F.min("asin").alias("group_id"),
            F.count("*").alias("group_size"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("group_reviews"),
        )
    )
    return lookup_join(members.drop("node"), group_stats, ["component"]).drop(
        "component"
    )


def device_purchase_reach(raw_products: DataFrame) -> DataFrame:
    """Return each reachable product's hop count from the nearest device in the also-bought graph."""
    nodes, edges = product_graph(raw_products, "also_buy")
    devices = device_products(clean_products(raw_products)).select("asin").distinct()
    start_nodes = materialize(nodes.join(devices, "asin"))
    origins = start_nodes.withColumnsRenamed(
        {"node": "origin", "asin": "nearest_device"}
    )
    reachable_nodes = balanced_join(
        shortest_paths(start_nodes, edges), origins, ["origin"]
    )
    return reachable_nodes.join(nodes, "node").select("asin", "hops", "nearest_device")
