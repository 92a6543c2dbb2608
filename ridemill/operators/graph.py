"""Graph algorithms as repeated joins. Nodes have an ``id``; edges go from ``src`` to ``dst``.

Every loop checkpoints its state to the shared folder, which keeps plans short and means that a
lost executor costs one step, not the scan of the trips behind the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.frames import broadcast_if_small, union_all
from ridemill.sources.workspace import checkpoint

_STEPS_PER_CHECK = 8
_MAX_CHECKS = 500
# Few, because each path is about to be extended to every node that it can reach.
_PATHS_PER_TASK = 4000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Each node's long-run share of a random walk, as ``score``, within ``tolerance`` in total.

    With probability ``damping`` the walk follows an edge, chosen in proportion to its ``weight``.
    Otherwise, and from nodes without edges, it jumps to any node.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    leaving = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    followed = edges.join(leaving, "src").selectExpr(
        "src AS id", "dst", f"{damping!r}D * weight / total AS chance", "0D AS own"
    )
    # Every jump lands uniformly, so its mass only scales the solution. Each node gets one move to
    # itself that carries that mass, and a step is a single join without a global sum.
    landings = nodes.selectExpr("id", "id AS dst", "0D AS chance", "1D AS own")
    moves = checkpoint(followed.unionByName(landings))
    work, size = moves.agg(F.count("*"), F.count_if(F.col("own") > 0)).first()
    scores = moves.filter("own > 0").select("id", (F.col("own") / size).alias("score"))
    if not size:
        return scores
    jumping = 1 - damping
    step = [
        F.expr("sum(score * chance + jump) AS score"),
        F.expr("sum(score * own) AS previous"),
    ]
    for _ in range(_MAX_CHECKS):
        lookup = broadcast_if_small(
            moves.withColumn("jump", F.col("own") * (jumping / size)), work
        )
        for _ in range(_STEPS_PER_CHECK):
            scores = scores.join(lookup, "id").groupBy(F.expr("dst AS id")).agg(*step)
        scores = checkpoint(scores)
        total, previous, change = scores.selectExpr(
            "sum(score)", "sum(previous)", "sum(abs(score - previous))"
        ).first()
        scores = scores.select("id", (F.col("score") / total).alias("score"))
        if 2 * change / total * damping / (1 - damping) <= tolerance:
            return scores
        # Let the jumps make up what the last step did not pass along, so the total stays at 1.
        jumping = 1 - (total - jumping) / previous
    raise RuntimeError(f"the scores did not come within {tolerance} of their limit")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """For each two different connected nodes, the least total ``cost`` and its fewest ``hops``.

    Costs must be whole and not negative. Once all best paths of up to n hops are known, any longer
    one of up to 2n is a best path of exactly n followed by a known one, so each step doubles n.
    """
    paths = checkpoint(
        edges.filter("src != dst").selectExpr("src", "dst", "cost", "1L AS hops")
    )
    reach = 1
    while True:
        known, extendable = paths.agg(
            F.count("*"), F.count_if(F.col("hops") == reach)
        ).first()
        if not extendable:
            return paths
        heads = (
            paths.filter(F.col("hops") == reach)
            .repartition(1 + extendable // _PATHS_PER_TASK, "src")
            .selectExpr("src AS origin", "dst AS src", "cost AS spent")
        )
        longer = (
            heads.join(broadcast_if_small(paths, known), "src")
            .filter("origin != dst")
            .selectExpr(
                "origin AS src",
                "dst",
                "spent + cost AS cost",
                f"hops + {reach} AS hops",
            )
        )
        # One number that orders by cost and then by hops keeps this a hash aggregation.
        base = 2 * reach + 1
        paths = checkpoint(
            union_all([paths, longer])
            .groupBy("src", "dst")
            .agg(F.min(F.col("cost") * base + F.col("hops")).alias("best"))
            .selectExpr(
                "src", "dst", f"best div {base} AS cost", f"best % {base} AS hops"
            )
        )
        reach *= 2


def label_pointer_components(pointers: DataFrame) -> DataFrame:
    """Label the connected parts of a graph in which each ``id`` points to one ``next`` node.

    Returns ``id`` and ``component``, an id that all nodes of one part have in common. Following
    the pointers ends in the part's only cycle. Each step doubles how far ``far`` lies ahead and
    keeps the ``least`` id on the way there, until the least id beyond ``far`` is the cycle's.
    """
    state = checkpoint(
        pointers.selectExpr("id", "next", "next AS far", "next AS least")
    )
    size = state.count()
    while True:
        ahead = state.selectExpr("id AS far", "far AS farther", "least AS component")
        state = checkpoint(
            state.select("id", "next", "far", "least")
            .join(broadcast_if_small(ahead, size), "far")
            .withColumn("least", F.least("least", "component"))
            .selectExpr("id", "next", "farther AS far", "least", "component")
        )
        neighbours = state.selectExpr("id AS next", "component AS next_component")
        linked = state.join(broadcast_if_small(neighbours, size), "next")
        if linked.filter("component != next_component").isEmpty():
            return state.select("id", "component")
