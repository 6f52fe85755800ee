"""Connected components by randomised contraction (Bögeholz et al., 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.frames import stage
from roomledger.operators.salting import Salting
from roomledger.sources.files import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a `component`, the ID of one node in that component.

    Each iteration contracts every node into the node with the lowest hash among itself and its neighbours. This
    removes a constant fraction of the nodes regardless of graph topology, so even a long chain converges in a
    logarithmic number of iterations. Skew from high-degree nodes is handled by map-side aggregation and salted
    joins. Every iteration is materialized to `scratch`, and the result reads from there.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        return stage(ordered.filter("a < b").distinct(), scratch)

    iterations, edges = [], normalize_edges(edges)
    while not edges.isEmpty():
        endpoints = F.array(F.col("a"), F.col("b"))
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), F.explode(endpoints).alias("other")
        )
        min_hash_node = F.min_by("other", F.xxhash64(F.lit(len(iterations)), "other"))
        leaders = stage(
            neighbours.groupBy("node").agg(min_hash_node.alias("leader")), scratch
        )
        iterations.append(
            (leaders, salting := Salting.sampled(edges, F.explode(endpoints)))
        )
        for endpoint in ("a", "b"):
            edges = salting.join(
                edges,
                leaders.toDF(endpoint, f"{endpoint}_leader"),
                [endpoint],
                spread_by=endpoints,
            )
        edges = normalize_edges(edges.select("a_leader", "b_leader").toDF("a", "b"))

    components = (iterations.pop()[0] if iterations else edges).toDF(
        "node", "component"
    )
    # Only a node's neighbours can merge into it, so the salting sampled from the edges also covers skew on `leader`.
    for leaders, salting in reversed(iterations):
        joined = salting.join(
            leaders,
            components.toDF("leader", "component"),
            ["leader"],
            "left",
            spread_by="node",
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
