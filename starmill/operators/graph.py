"""Algorithms on the bipartite graph in which each rating is an edge between a customer and a movie.

Customers far outnumber movies, so both algorithms iterate on a table of movies and avoid
reshuffling the rating edges. Both run until convergence, with no iteration limit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from starmill.operators.joins import look_up, materialize_for_broadcast
from starmill.operators.selection import PAIR_KEY, union_customers_and_movies
from starmill.storage.scratch import IterationState, cached, materialize


def compute_k_core(ratings: DataFrame, min_links: int = 20) -> DataFrame:
    """Return the k-core: the nodes of the largest subgraph with all degrees at least `min_links`.

    Each iteration keeps the customers with enough edges to the remaining movies, then the movies
    with enough of those customers. It has converged when an iteration removes no movies.
    """
    edges_by_customer = ratings.select(*PAIR_KEY).distinct().repartition("customer_id")
    state = IterationState(ratings.sparkSession, "core")
    has_min_degree = col("n_links") >= min_links
    customer_degree = count("*").over(Window.partitionBy("customer_id"))
    with cached(edges_by_customer.sortWithinPartitions("customer_id")) as edges:
        remaining_edges, previous_count = edges, None
        while True:
            active_edges = remaining_edges.withColumn(
                "n_links", customer_degree
            ).filter(has_min_degree)
            movies = state.advance(
                _compute_degrees(active_edges, "movie_id").filter(has_min_degree)
            )
            remaining_edges = look_up(
                edges, movies.select("movie_id"), "movie_id", "semi"
            )
            if (n_movies := movies.count()) == previous_count:
                break
            previous_count = n_movies
        customers = materialize(
            _compute_degrees(remaining_edges, "customer_id").filter(has_min_degree),
            "core",
        )
    return union_customers_and_movies(customers, movies)


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return the ID and size of the connected component of every customer and movie.

    A component's ID is its minimum movie ID. Each customer is replaced by edges from their lowest
    movie ID to their other movies, which preserves the components and leaves a movie-only graph.
    """
    rating_edges = ratings.select(*PAIR_KEY)
    min_movie_ids = rating_edges.groupBy("customer_id").agg(
        F.min("movie_id").alias("low")
    )
    representatives = materialize(min_movie_ids, "anchors")
    movie_edges = look_up(rating_edges, representatives, "customer_id").select(
        col("movie_id").alias("high"), "low"
    )
    roots = find_component_roots(movie_edges.distinct()).withColumnRenamed(
        "low", "component_id"
    )
    members = union_customers_and_movies(
        look_up(representatives.withColumnRenamed("low", "high"), roots, "high").drop(
            "high"
        ),
        roots.withColumnRenamed("high", "movie_id"),
    )
    sizes = members.groupBy("component_id").agg(
        *(
            count_if(col("side") == side).alias(f"n_{side}s")
            for side in ("customer", "movie")
        )
    )
    return look_up(members, materialize_for_broadcast(sizes), "component_id").select(
        "side", "id", *sizes.columns
    )


def _compute_degrees(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(key).agg(count("*").alias("n_links"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node (`high`) to the minimum node of its component (`low`).

    Input edges must satisfy `high` >= `low`. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They shorten paths
    geometrically and never increase the number of edges.
    """
    input_edges = materialize(edges, "edges")
    state = IterationState(edges.sparkSession, "components")
    edges = input_edges.filter("high != low")
    while not _is_star_forest(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    self_loops = input_edges.select("high", col("high").alias("low"))
    return materialize(
        self_loops.union(edges).groupBy("high").agg(F.min("low").alias("low")), "roots"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = look_up(
        edges.withColumnRenamed("low", "node"),
        materialize_for_broadcast(min_neighbours),
        "node",
        "left",
    )
    return joined.select("high", coalesce("lowest", "node").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = look_up(edges, materialize_for_broadcast(min_neighbours), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("has_lower").alias("has_lower")
    )
    return nodes.filter("has_lower AND n > 1").isEmpty()
