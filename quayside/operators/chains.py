"""Root resolution for parent-child hierarchies."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.operators.joins import fits_broadcast, salted_join


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Find the root of every ``node`` by following its ``parent`` links.

    Returns ``node``, ``status``, ``root`` and ``depth``. A path is ``rooted`` if it ends at a node
    without a parent, ``dangling`` if it ends at a node whose parent is unknown, and a ``cycle``,
    with null root and depth, if it never ends.

    Uses pointer jumping: each iteration extends every unresolved path with the path of its next node,
    so a chain of n edges takes log2(n) iterations. The shortest unresolved finite path always resolves
    in the next iteration, so an iteration that resolves nothing means only cycles remain.
    """
    paths = pin(
        edges.select(
            "node",
            F.when(F.col("parent").isNull(), "rooted").alias("status"),
            F.col("node").alias("root"),
            F.lit(0).cast("bigint").alias("depth"),
            F.col("parent").alias("next"),
        )
    )
    can_broadcast = fits_broadcast(paths)
    resolved = []
    unresolved = paths
    unresolved_count = None
    while True:
        resolved.append(unresolved.filter("status IS NOT NULL"))
        unresolved = unresolved.filter("status IS NULL")
        paths = reduce(DataFrame.unionByName, resolved, unresolved)
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            break
        next_paths = paths.selectExpr(
            "node AS next", "struct(status, root, depth, next) AS onward"
        )
        if can_broadcast:
            joined = unresolved.join(F.broadcast(next_paths), "next", "left")
        else:
            joined = salted_join(unresolved, next_paths, ["next"])
        unresolved = pin(
            joined.selectExpr(
                "node",
                "if(onward IS NULL, 'dangling', onward.status) AS status",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth + 1, 0) AS depth",
                "onward.next AS next",
            )
        )
    return paths.selectExpr(
        "node",
        "coalesce(status, 'cycle') AS status",
        "if(status IS NULL, NULL, root) AS root",
        "CAST(if(status IS NULL, NULL, depth) AS int) AS depth",
    )
