"""Graph algorithms over nodes connected by a shared link, such as clients with the same email.

The operators take `memberships` with a bigint `node` and a `link`. They never expand a link into node
pairs, so the cost stays linear even if a third of all nodes share it. Each iteration is materialized to
shared storage, which truncates lineage and lets a lost executor's work resume from the last iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lendhouse.operators import union_all
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.skew import hot_keys, is_broadcastable
from lendhouse.sources.scratch import materialize


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Map each node to its `root`, the lowest node in its connected component. Roots themselves are omitted."""
    star_edges = _with_min_node(memberships).filter("node <> lowest")
    return find_components_from_edges(
        star_edges.selectExpr("node AS high", "lowest AS low")
    )


def find_components_from_edges(edges: DataFrame) -> DataFrame:
    """Find components as `find_connected_components` does, given edges from a `high` node to a `low` node.

    Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), so a path of n nodes takes about log n iterations.
    """
    edges, checksum = _materialize_edges(edges.select("high", "low"))
    previous_checksum = None
    while checksum != previous_checksum:
        previous_checksum = checksum
        edges, checksum = _materialize_edges(
            _small_star(_large_star(edges), keys_like=edges)
        )
    return edges.toDF("node", "root")


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable node's nearest `origin` and its distance in `hops`. Ties go to the lowest origin.

    `origins` must be distinct. Nodes and shared links form a bipartite graph. A multi-source shortest path
    search crosses a whole unbranched path per iteration and writes only the vertices whose best path
    improves. Nodes with a single shared link are leaves, so they are joined back at the end.
    """
    origins = materialize(origins.select("node"))
    edges = (
        _with_min_node(memberships)
        .selectExpr("node", "concat('link ', link) AS vertex")
        .distinct()
    )
    is_inner = (F.count("*").over(Window.partitionBy("node")) > 1) | F.col("is_origin")
    flagged = edges.join(
        origins.withColumn("is_origin", F.lit(True)), "node", "left"
    ).fillna(False)
    flagged = materialize(flagged.withColumn("is_inner", is_inner))
    paths = _contract_paths(
        flagged.filter("is_inner").selectExpr(
            "string(node) AS tail", "vertex AS head", "is_origin"
        )
    )
    hot_vertices = [] if is_broadcastable(paths) else hot_keys(paths, "vertex")

    def select_shortest(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("vertex").agg(F.min("way").alias("way"))

    frontiers = [
        origins.selectExpr(
            "string(node) AS vertex", "struct(0 AS length, node AS origin) AS way"
        )
    ]
    num_updated = True
    while num_updated:
        reached = lookup_join(paths, frontiers[-1], "vertex", "inner", hot=hot_vertices)
        candidates = reached.selectExpr(
            "target AS vertex",
            "struct(way.length + length AS length, way.origin) AS way",
        )
        visited = union_all(frontiers).toDF("known", "known_way")
        improved = select_shortest(candidates).join(
            visited, F.expr("vertex = known AND way >= known_way"), "left_anti"
        )
        frontier, (num_updated,) = _materialize_with_counts(improved, "true")
        frontiers.append(frontier)

    shortest_paths = materialize(select_shortest(union_all(frontiers)))
    inner_nodes = shortest_paths.filter("vertex NOT LIKE 'link %'").selectExpr(
        "try_cast(vertex AS bigint) AS node", "way"
    )
    leaf_nodes = lookup_join(
        flagged.filter("NOT is_inner"), shortest_paths, "vertex", "inner"
    ).select("node", "way")
    return inner_nodes.union(leaf_nodes).selectExpr(
        "node", "int((way.length + 1) DIV 2) AS hops", "way.origin"
    )


def _contract_paths(node_to_link: DataFrame) -> DataFrame:
    """Return the path `length` from each origin, branch or leaf (`vertex`) to every `target` up to the next one.

    Each edge starts a walk that continues through non-origin vertices of degree two. Each iteration extends
    an active walk with the walk starting at its end (pointer jumping), so n vertices take log n iterations.
    Walks on a cycle with no origin or branch never finish, and are dropped once no other walks remain.
    """
    edges = node_to_link.union(node_to_link.select("head", "tail", F.lit(False)))
    degree_two_vertices = (
        edges.groupBy("tail")
        .agg(
            F.expr("count(*) = 2 AND NOT any(is_origin) AS is_passage"),
            F.min("head"),
            F.max("head"),
        )
        .filter("is_passage")
        .toDF("head", "is_passage", "one", "other")
    )
    steps = lookup_join(edges, degree_two_vertices, "head")
    steps = steps.selectExpr(
        "tail",
        "head",
        "head AS end",
        "1 AS length",
        "if(tail = one, other, one) AS onward",
    )
    finished_walks = []
    while True:
        walks, (num_finished, num_active) = _materialize_with_counts(
            steps, "onward IS NULL", "onward IS NOT NULL"
        )
        finished_walks.append(walks.filter("onward IS NULL"))
        if not (num_finished and num_active):
            return union_all(finished_walks).selectExpr(
                "tail AS target", "end AS vertex", "length"
            )
        active_walks = walks.filter("onward IS NOT NULL")
        extensions = union_all([active_walks, *finished_walks]).toDF(
            "end", "onward", "new_end", "more", "new_onward"
        )
        joined = active_walks.join(extensions, ["end", "onward"])
        steps = joined.selectExpr(
            "tail",
            "head",
            "new_end AS end",
            "length + more AS length",
            "new_onward AS onward",
        )


def _materialize_with_counts(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, list[int]]:
    """Materialize the rows and count those matching each condition in the same pass."""
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if({condition}) AS count{n}")
        for n, condition in enumerate(conditions)
    )
    materialized = materialize(rows.observe(observation, *count_exprs))
    return materialized, [observation.get[f"count{n}"] for n in range(len(conditions))]


def _with_min_node(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of links with multiple nodes, adding each link's minimum node as `lowest`."""
    memberships = materialize(memberships)
    node_bounds = memberships.groupBy("link").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    return lookup_join(
        memberships,
        node_bounds.filter("lowest < highest").drop("highest"),
        "link",
        "inner",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "coalesce(lowest, low) AS low", "high"
    )


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    rewired = lookup_join(edges, min_neighbours, "high", "inner", keys_like=keys_like)
    return rewired.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the distinct edges and return them with a checksum for detecting convergence.

    A step can only lower endpoints or merge edges, so an unchanged count and sum mean no edge changed.
    """
    observation = Observation()
    endpoint_sum = F.sum(F.col("high").cast("decimal(28,0)") + F.col("low"))
    materialized = materialize(
        edges.distinct().observe(
            observation, F.count("*").alias("edges"), endpoint_sum.alias("ends")
        )
    )
    return materialized, observation.get
