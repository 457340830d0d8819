"""Cluster title aliases that refer to the same game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from viewmart.functions.snapshots import has_title
from viewmart.functions.text import search_key
from viewmart.operators.components import connected_components
from viewmart.operators.skew import skew_join
from viewmart.plans.titles.searches import aggregate_staged_titles
from viewmart.schemas import GAMES, STAGING, TITLE_REVIEWS
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables


def title_alias_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each known title to a cluster. A cluster with several games indicates a bad link."""
    snapshots, games, reviews = read_tables(
        spark, source, STAGING, GAMES, TITLE_REVIEWS
    )
    link_columns = ("game_title", "game_id")
    title_links = games.select(*link_columns).union(
        reviews.filter("is_match").select(*link_columns)
    )
    return cluster_titles(snapshots.select("game_title"), title_links)


def cluster_titles(titles: DataFrame, title_links: DataFrame) -> DataFrame:
    """Cluster titles transitively connected by shared search keys or ``title_links`` to games.

    The graph's only nodes are games: each key is represented by its minimum game ID, and a key
    linked to several games adds edges between them. A key with no game forms its own cluster.
    """
    key_links = title_links.filter(has_title()).select(
        search_key("game_title").alias("search_key"), "game_id"
    )
    key_links = materialize(key_links.distinct(), "key-games")
    key_nodes = key_links.groupBy("search_key").agg(F.min("game_id").alias("node"))
    edges = skew_join(key_links, key_nodes, "search_key").selectExpr(
        "node", "game_id AS neighbour"
    )
    components = connected_components(edges)

    known_titles = aggregate_staged_titles(
        titles.union(title_links.select("game_title"))
    )
    title_nodes = skew_join(known_titles, key_nodes, "search_key", "left")
    cluster_sql = "struct(coalesce(component, node) AS game, if(node IS NULL, search_key, NULL) AS key)"
    members = skew_join(title_nodes, components, "node", "left")
    members = materialize(
        members.selectExpr("game_title", f"{cluster_sql} AS cluster"), "members"
    )

    game_counts = components.groupBy("component").agg(count("*").alias("games"))
    clusters = (
        members.groupBy("cluster")
        .agg(
            F.min("game_title").alias("cluster_title"), count("*").alias("cluster_size")
        )
        .join(game_counts, expr("cluster.game = component"), "left")
        .withColumn("games", expr("coalesce(games, if(cluster.game IS NULL, 0, 1))"))
    )
    return skew_join(members, clusters, "cluster").drop("cluster", "component")
