"""Algorithms on the bipartite user-product review graph. A user and a product with the same id are distinct nodes."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, greatest, lit, stack, zeroifnull

from fairstars.analytics.normalization import score_reviews
from fairstars.analytics.reviewers import USER_PRODUCT_KEY
from fairstars.functions.validity import is_finite
from fairstars.operators.bipartite import OPPOSITE, BipartiteGraph, stack_sides
from fairstars.operators.components import connected_components
from fairstars.operators.packed import PackedGraph, Rule, sum_and_count
from fairstars.operators.skew import join_salted, join_summary
from fairstars.sources.scratch import Steps, checkpoint, checkpoint_as_table

MAX_PEELING_ITERATIONS = 12


def review_edges(reviews: DataFrame) -> DataFrame:
    return reviews.filter(is_finite()).select(*USER_PRODUCT_KEY).distinct()


def review_graph_core(reviews: DataFrame, min_links: int = 5) -> DataFrame:
    """Return the nodes of the k-core: the largest subgraph in which every node has degree at least ``min_links``.

    Peeling alternates between users and products, and only the removed nodes send messages to their neighbours. If it
    has not converged after ``MAX_PEELING_ITERATIONS``, cascading removals are resolved in bulk and peeling resumes on
    the remaining edges.
    """
    edges = review_edges(reviews)
    while True:
        with BipartiteGraph(edges) as graph, Steps() as store:
            nodes_by_side = _peel_low_degree_nodes(graph, min_links, store)
            core = stack_sides(
                nodes_by_side["user_id"], nodes_by_side["product_id"]
            ).drop("n_links")
            if core.filter(col("core_links") < min_links).isEmpty():
                return checkpoint_as_table(core)
            edges = checkpoint_as_table(
                _edges_after_cascade(graph.links, nodes_by_side, min_links, store)
            )


def _peel_low_degree_nodes(
    graph: BipartiteGraph, min_links: int, store: Steps
) -> dict[str, DataFrame]:
    """Peel for a bounded number of iterations and return each side's remaining nodes and degrees (``core_links``)."""
    is_low_degree = col("core_links") < min_links
    nodes_by_side = {
        side: nodes.withColumn("core_links", col("n_links"))
        for side, nodes in graph.nodes.items()
    }
    for iteration, (side, other_side) in zip(
        range(MAX_PEELING_ITERATIONS), cycle(OPPOSITE.items())
    ):
        dropped = nodes_by_side[side].filter(is_low_degree)
        if iteration and dropped.isEmpty():
            break
        decrements = graph.send(dropped, {"n_lost": count("*")}).drop("n_links")
        new_degree = col("core_links") - zeroifnull("n_lost")
        updated = (
            nodes_by_side[other_side]
            .join(decrements, other_side, "left")
            .withColumn("core_links", new_degree)
        )
        nodes_by_side = {
            side: nodes_by_side[side].filter(~is_low_degree),
            other_side: store(updated.drop("n_lost")),
        }
    return nodes_by_side


def _edges_after_cascade(
    edges: DataFrame, nodes_by_side: dict[str, DataFrame], min_links: int, store: Steps
) -> DataFrame:
    """Return the edges that remain after cascading the removal of low-degree nodes.

    A node of degree exactly ``min_links`` is removed if any neighbour is, so a connected component of such nodes is
    removed entirely if it is adjacent to a node below the threshold.
    """
    for side, nodes in nodes_by_side.items():
        excess_degree = (col("core_links") - min_links).alias(f"{side}_spare")
        edges = join_summary(
            edges, nodes.select(side, "n_links", excess_degree), [side], "n_links"
        ).drop("n_links")
    edges = store(
        edges.withColumns(
            {f"{side}_node": concat(lit(side[0]), side) for side in USER_PRODUCT_KEY}
        )
    )
    endpoints = stack(
        lit(2),
        *[f"{side}_{name}" for side in USER_PRODUCT_KEY for name in ("node", "spare")],
    ).alias("node", "spare")
    # Connect every low-degree node to an empty-string sentinel, which sorts first and so becomes their component id.
    sentinel_edges = (
        edges.select(endpoints).filter(col("spare") < 0).select("node", lit(""))
    )
    cascade_edges = edges.filter(
        greatest("user_id_spare", "product_id_spare") <= 0
    ).select("user_id_node", "product_id_node")
    dropped = store(
        connected_components(cascade_edges.union(sentinel_edges))
        .filter(col("component") == "")
        .select("node")
    )
    for side in USER_PRODUCT_KEY:
        edges = join_salted(
            edges, dropped.toDF(f"{side}_node"), [f"{side}_node"], "left_anti"
        )
    return edges.select(*USER_PRODUCT_KEY)


def review_graph_components(reviews: DataFrame) -> DataFrame:
    """Label every user and product with its connected component and that component's user and product counts.

    The component id is its smallest product id. Components share no reviewers, so their scores are not comparable.
    """
    # Contract each user into their smallest product id, which leaves a much smaller product-only graph.
    edges = checkpoint(review_edges(reviews))
    user_nodes = checkpoint(
        edges.groupBy("user_id").agg(
            F.min("product_id").alias("node"), count("*").alias("n_links")
        )
    )
    product_edges = join_summary(edges, user_nodes, ["user_id"], "n_links").select(
        "node", "product_id"
    )
    products = connected_components(product_edges).withColumnRenamed(
        "component_size", "n_products"
    )

    user_counts = user_nodes.groupBy("node").agg(count("*").alias("n_followers"))
    products = checkpoint(products.join(user_counts, "node", "left"))
    sizes = products.groupBy("component").agg(
        F.sum("n_followers").alias("n_users"), count("*").alias("n_nodes")
    )
    products = checkpoint(join_summary(products, sizes, ["component"], "n_nodes"))
    columns = ["component", "n_users", "n_products"]
    users = join_summary(user_nodes, products, ["node"], "n_followers")
    return stack_sides(
        users.select("user_id", *columns),
        products.select(col("node").alias("product_id"), *columns),
    )


def product_pagerank(
    reviews: DataFrame, steps: int = 20, reset_prob: float = 0.15
) -> DataFrame:
    """Compute product PageRank on the graph that links each user to the products they rated above their own mean.

    All N nodes start at 1 / N and are updated synchronously. Product ranks depend only on the previous step's user
    ranks and vice versa, so each step computes only the side that the final product ranks depend on.
    """
    edges = (
        score_reviews(reviews.filter(is_finite()))
        .filter(col("score") > 0)
        .select(*USER_PRODUCT_KEY)
        .distinct()
    )
    with PackedGraph(edges) as graph:
        uniform_rank = 1 / max(sum(nodes.count() for nodes in graph.nodes.values()), 1)
        rank_rule = Rule(
            lambda contribs, _: sum_and_count(contribs),
            lambda sums: reset_prob * uniform_rank + (1 - reset_prob) * sums[:, :1],
        )
        # Until the last step, each node stores its per-edge contribution: its rank divided by its degree.
        contrib_rule = rank_rule._replace(
            finish=lambda sums: rank_rule.finish(sums) / sums[:, 1:]
        )
        initial = uniform_rank / col("n_links") if steps else lit(uniform_rank)
        rules = [
            contrib_rule if step < steps else rank_rule for step in range(1, steps + 1)
        ]
        products = graph.table(
            graph.relay(
                graph.start("user_id" if steps % 2 else "product_id", [initial]), rules
            )
        )
    return products.select(
        "product_id",
        col("n_links").alias("n_fans"),
        col("vector")[0].alias("walk_score"),
    )
