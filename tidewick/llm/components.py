"""Connected components by iterative graph contraction (Lacki et al., Connected Components at Scale, 2018)."""

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewick.operators.skew import join_lookup
from tidewick.workspace import SizedDataFrame, stage_as_parquet


def merge_components(
    components: SizedDataFrame, edges: SizedDataFrame
) -> SizedDataFrame:
    """Assign the same ``component`` label to all nodes whose components are connected by ``edges``.

    ``components`` has one row per ``node``, and ``edges`` has endpoints ``a`` and ``b``. In each iteration, every
    component adopts the label with the smallest hash among itself and its neighbours. This shrinks the component count
    by a constant factor for any graph topology. No single task has to collect a whole component or all edges of a node.
    """
    if not edges.size:
        return components
    # Store nodes alongside the edges as self-loops on their components, so each iteration is one pass over one table.
    self_loops = components.rows.selectExpr(
        "component AS a", "component AS b", "node AS row", "false AS is_link"
    )
    graph = _relabel_edges(
        edges.rows.selectExpr("a", "b", "xxhash64(a, b) AS row", "true AS is_link"),
        components,
    )
    graph = graph.unionByName(self_loops)
    for step in itertools.count():
        observation = Observation()
        graph = stage_as_parquet(
            graph.observe(observation, F.count_if("is_link").alias("links")),
            "components",
        )
        if not observation.get["links"]:
            return components._replace(
                rows=graph.selectExpr("row AS node", "a AS component")
            )
        label = F.when(
            F.xxhash64("a", F.lit(step)) < F.xxhash64("b", F.lit(step)), F.col("a")
        ).otherwise(F.col("b"))
        candidates = graph.filter("is_link").select(
            F.explode(F.array("a", "b")).alias("end"), label.alias("offer")
        )
        new_labels = candidates.groupBy("end").agg(
            F.min_by("offer", F.xxhash64("offer", F.lit(step)))
        )
        graph = _relabel_edges(
            graph,
            SizedDataFrame(
                new_labels, min(components.size, 2 * observation.get["links"])
            ),
        )


def _relabel_edges(graph: DataFrame, names: SizedDataFrame) -> DataFrame:
    """Relabel endpoints that have a mapping in ``names``, and drop edges that collapse into self-loops."""
    for endpoint in "a", "b":
        joined = join_lookup(
            graph,
            names._replace(rows=names.rows.toDF(endpoint, "new")),
            endpoint,
            "row",
            "left",
        )
        graph = joined.withColumn(endpoint, F.coalesce("new", endpoint)).drop("new")
    return graph.filter("a != b OR NOT is_link")
