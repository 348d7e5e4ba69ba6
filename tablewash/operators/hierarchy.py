"""Management hierarchy as an iterative Spark graph computation.

The hierarchy is a functional graph: each employee has at most one
manager.  Every traversal here uses pointer doubling, so the number of
Spark rounds grows with the logarithm of the chain length, each round is
one join or aggregate over the node table (never pairs of nodes), and
every round is checkpointed to the shared checkpoint folder to keep
lineage short and make lost executors cheap to recover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.tables import materialize

MAX_ROUNDS = 64  # 2**64 steps: longer than any chain a table can hold
SALTS = 16


def manager_graph(df: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Nodes and their manager: ``(id, mgr)``.

    Nodes are the distinct non-NULL ids; a node's manager is the smallest
    non-NULL manager id among its rows, kept only if it is itself a node.
    """
    per_node = materialize(df.where(F.col(node).isNotNull()).groupBy(F.col(node).alias("id"))
                           .agg(F.min(parent).alias("cand")))
    led = per_node.where(F.col("cand").isNotNull())
    known = led.select("cand").distinct().join(shuffled(per_node.select(F.col("id").alias("cand"))), "cand", "left_semi")
    # nodes of one manager are dealt to SALTS tasks, so a manager of most nodes does not fill one
    salted = led.withColumn("__salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    parts = known.select("cand", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__salt"))
    found = salted.join(shuffled(parts), ["cand", "__salt"], "left_semi")
    return per_node.select("id").join(shuffled(found.select("id", F.col("cand").alias("mgr"))), "id", "left")


def shuffled(nodes: DataFrame) -> DataFrame:
    """``nodes`` for a join that shuffles both sides.

    A table with a row per employee is never broadcast: Spark estimates its
    size from compressed files and a few columns, far below what the driver
    would have to hold.  Adaptive execution splits the rows of a manager whom
    many name.
    """
    return nodes.hint("merge")


def _cp(df: DataFrame) -> DataFrame:
    return materialize(df)


def chain_to_root(graph: DataFrame) -> DataFrame:
    """Depth and top manager of every node; NULL for chains that loop.

    State per node: ``anc`` (an ancestor) at distance ``dist`` and ``fin``
    (``anc`` has no manager).  Each round the unfinished nodes jump to
    their ancestor's ancestor, doubling the distance covered.  After a
    round that finishes no node, every remaining node leads into a cycle
    (finite depths form unbroken ranges, so one would have finished).
    """
    state = _cp(graph.select(
        "id",
        F.coalesce(F.col("mgr"), F.col("id")).alias("anc"),
        F.when(F.col("mgr").isNull(), 0).otherwise(1).alias("dist"),
        F.col("mgr").isNull().alias("fin"),
        F.col("mgr").isNull().alias("root")))
    open_count = state.where(~F.col("fin")).count()
    for _ in range(MAX_ROUNDS):
        if open_count == 0:
            break
        t = state.select(F.col("id").alias("anc"), F.col("anc").alias("t_anc"),
                         F.col("dist").alias("t_dist"), F.col("fin").alias("t_fin"),
                         F.col("root").alias("t_root"))
        moving = state.where(~F.col("fin")).join(shuffled(t), "anc", "inner").select(
            "id", F.col("t_anc").alias("anc"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            (F.col("t_fin") | F.col("t_root")).alias("fin"), "root")
        state = _cp(state.where(F.col("fin")).unionByName(moving))
        now_open = state.where(~F.col("fin")).count()
        if now_open == open_count:
            break
        open_count = now_open
    else:
        raise RuntimeError(f"chains unfinished after {MAX_ROUNDS} rounds")
    return state.select(
        F.col("id").alias("employee_id"),
        F.when(F.col("fin"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("fin"), F.col("anc")).cast("int").alias("top_manager_id"))


def cycle_members(graph: DataFrame) -> DataFrame:
    """Nodes on a management cycle, with the cycle's smallest id as label.

    Only nodes whose chain never ends are examined.  One doubling loop
    tracks, for each such node, its ancestor 2**k steps up and the smallest
    id within those steps.  The ancestors form shrinking sets; once a round
    leaves the set's size unchanged it maps onto itself, so it is exactly
    the cycle nodes.  Labels are final once a round changes none; on a
    cycle the window then spans the whole cycle, so its label is the
    cycle's smallest id.
    """
    depth = chain_to_root(graph)
    looping = depth.where(F.col("depth").isNull()).select(F.col("employee_id").alias("id"))
    loose = graph.join(shuffled(looping), "id", "left_semi")
    state = _cp(loose.select("id", F.col("mgr").alias("p"), F.least("id", "mgr").alias("lab")))
    size = state.select("p").distinct().count()
    for _ in range(MAX_ROUNDS):
        nxt = state.alias("a").join(shuffled(state.alias("b")), F.col("a.p") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.p").alias("p"),
            F.least(F.col("a.lab"), F.col("b.lab")).alias("lab"),
            (F.col("b.lab") < F.col("a.lab")).alias("changed"))
        nxt = _cp(nxt)
        stats = nxt.agg(F.count_distinct("p").alias("size"),
                        F.count_if("changed").alias("changed")).collect()[0]
        state = nxt.drop("changed")
        if stats["size"] == size and stats["changed"] == 0:
            break
        size = stats["size"]
    else:
        raise RuntimeError(f"cycles unfinished after {MAX_ROUNDS} rounds")
    image = state.select(F.col("p").alias("id")).distinct()
    members = state.join(shuffled(image), "id", "left_semi")
    return members.select(F.col("id").alias("employee_id"), F.col("lab").alias("cycle_id"))


def cycles(graph: DataFrame) -> DataFrame:
    """Nodes on a cycle and the number of distinct nodes on it."""
    members = cycle_members(graph)
    sizes = members.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return members.join(shuffled(sizes), "cycle_id").select("employee_id", "cycle_length")


def reporting_tree_sizes(graph: DataFrame) -> DataFrame:
    """Direct reports and all (direct plus indirect) reports of every node.

    Cycle edges are cut so the graph is a forest, and the number of
    descendants within distance below 2**k is doubled each round:
    ``A[k+1](v) = A[k](v) + sum of A[k](w) over w whose 2**k-th ancestor
    is v``; jump pointers double alongside.  The sum is a grouped
    aggregate with map-side combine, so a manager with a huge team is one
    row per map task.  A node on a cycle counts its whole basin (every
    node of the cycle and of the trees hanging on it) except itself.
    """
    members = _cp(cycle_members(graph))
    on_cycle = members.select(F.col("employee_id").alias("id"), F.lit(1).alias("oc"))
    cut = graph.join(shuffled(on_cycle), "id", "left").select(
        "id", F.when(F.col("oc").isNull(), F.col("mgr")).alias("p"))
    state = _cp(cut.select("id", "p", F.lit(1).cast("long").alias("a")))
    for _ in range(MAX_ROUNDS):
        if state.where(F.col("p").isNotNull()).limit(1).count() == 0:
            break
        gained = state.where(F.col("p").isNotNull()).groupBy(F.col("p").alias("id")) \
                      .agg(F.sum("a").alias("g"))
        ptr = state.select(F.col("id").alias("p"), F.col("p").alias("pp"))
        grown = state.join(shuffled(gained), "id", "left").select(
            "id", "p", (F.col("a") + F.coalesce(F.col("g"), F.lit(0))).alias("a"))
        moving = grown.where(F.col("p").isNotNull()).join(shuffled(ptr), "p").select("id", F.col("pp").alias("p"), "a")
        state = _cp(grown.where(F.col("p").isNull()).unionByName(moving))
    else:
        raise RuntimeError(f"reports uncounted after {MAX_ROUNDS} rounds")
    subtree = state.select("id", "a")
    basin = (subtree.join(shuffled(members.select(F.col("employee_id").alias("id"), "cycle_id")), "id")
                    .groupBy("cycle_id").agg(F.sum("a").alias("basin")))
    in_basin = members.join(shuffled(basin), "cycle_id").select(F.col("employee_id").alias("id"), "basin")
    direct = (graph.where(F.col("mgr").isNotNull() & (F.col("mgr") != F.col("id")))
                   .groupBy(F.col("mgr").alias("id")).agg(F.count(F.lit(1)).alias("direct")))
    out = (graph.select("id").join(shuffled(subtree), "id", "left").join(shuffled(in_basin), "id", "left")
                .join(shuffled(direct), "id", "left"))
    total = F.coalesce(F.col("basin"), F.col("a")) - 1
    return out.select(F.col("id").alias("employee_id"),
                      F.coalesce(F.col("direct"), F.lit(0)).cast("long").alias("direct_reports"),
                      total.cast("long").alias("total_reports"))


def span_by_level(graph: DataFrame) -> DataFrame:
    """Span of control per depth of the hierarchy.

    Per depth (NULL for chains that loop): nodes, managers (nodes with at
    least one direct report), direct reports of those managers, and the
    mean span.  Direct reports are one grouped count over the graph.
    """
    depth = chain_to_root(graph).select(F.col("employee_id").alias("id"), "depth")
    direct = (graph.where(F.col("mgr").isNotNull() & (F.col("mgr") != F.col("id")))
                   .groupBy(F.col("mgr").alias("id")).agg(F.count(F.lit(1)).alias("direct")))
    nodes = depth.join(shuffled(direct), "id", "left").withColumn("direct", F.coalesce("direct", F.lit(0)))
    g = nodes.groupBy("depth").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("direct") > 0).alias("managers"),
        F.sum("direct").alias("direct_reports"))
    return g.withColumn("avg_span", F.when(F.col("managers") > 0,
                                           F.col("direct_reports") / F.col("managers")))
