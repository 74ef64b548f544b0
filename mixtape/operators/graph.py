"""Graph analytics on the artist co-occurrence graph.

Artists are numbered, and the graph is kept as small as each algorithm allows. PageRank
needs the playlists' artist sets only, never the pairs in them. Communities need the
linked pairs once, and then a few links per artist. Each round is written as a table in the
shared checkpoint folder and read back, so plans stay one round deep and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixtape.operators.cooccurrence import count_pairs, item_pids, numbered_sets
from mixtape.session import remove_scratch, scratch_path

_MEMBERS_A_TASK = 4_000_000


def pagerank(
    nodes: DataFrame,
    sets: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
) -> DataFrame:
    """(node, pagerank) in the graph that links two nodes once for every set holding both.

    `nodes` has the column node, `sets` an array column `items` of distinct nodes. Nodes without
    links spread their rank evenly. Iterates r' = (1 - d)/n + d * (sum of r(a) * w(a,b) / W(a) over
    neighbours + dangling mass / n) until no rank changes by more than `tol` of itself, a test that
    means the same for any number of nodes.

    A set gives each member the shares r / W of all its other members, which is their sum without
    the member's own. So a round reads each membership once, however many pairs a set has. The table
    of shares, two numbers per node, is broadcast in each round.
    """
    spark = nodes.sparkSession
    root = scratch_path(spark, "pagerank")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    linking = sets.where(F.size("items") > 1).withColumn("_set", F.monotonically_increasing_id())
    n_members = linking.agg(F.sum(F.size("items"))).first()[0] or 0
    # Few tasks, as each one sends a row for every node that it has seen.
    n_tasks = max(spark.sparkContext.defaultParallelism, n_members // _MEMBERS_A_TASK)
    dealt = linking.repartition(n_tasks, "_set").select("_set", (F.size("items") - 1).alias("others"), F.explode("items").alias("node"))
    members = dealt.sortWithinPartitions("_set").cache()
    weights = members.groupBy("node").agg(F.sum("others").alias("weight"))
    start = nodes.select("node").join(weights, "node", "left").select("node", "weight", F.lit(1.0 / n).alias("r"), F.lit(0.0).alias("_old"))
    start.write.parquet(f"{root}/round=0")
    ranks = spark.read.parquet(f"{root}/round=0").drop("_old")
    dangling = ranks.where("weight IS NULL").agg(F.sum("r")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for i in count(1):
        shares = ranks.where("weight IS NOT NULL").select("node", (F.col("r") / F.col("weight")).alias("share"))
        given = members.join(F.broadcast(shares), "node").select(
            "node", (F.sum("share").over(Window.partitionBy("_set")) - F.col("share")).alias("given")
        )
        updated = ranks.join(given.groupBy("node").agg(F.sum("given").alias("c")), "node", "left").select(
            "node",
            "weight",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("r"),
            F.col("r").alias("_old"),
        )
        updated.write.parquet(f"{root}/round={i}")
        written = spark.read.parquet(f"{root}/round={i}")
        stats = written.agg(
            F.max(F.abs(F.col("r") - F.col("_old")) / F.col("r")).alias("delta"),
            F.sum(F.when(F.col("weight").isNull(), F.col("r")).otherwise(0.0)).alias("dangling"),
        ).first()
        remove_scratch(spark, f"{root}/round={i - 1}")
        ranks = written.drop("_old")
        dangling = stats["dangling"] or 0.0
        if (stats["delta"] or 0.0) < tol:
            break
    members.unpersist()
    return ranks.select("node", F.col("r").alias("pagerank"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node that has an edge: the smallest node it can reach.

    `edges` has two columns of one orderable type. Large-star and small-star steps
    alternate until a round changes nothing; the links then form one star per
    component. Chains halve in every round, so long ones need few rounds. Each round
    is a table in the shared checkpoint folder, and older rounds are removed.
    """
    spark = edges.sparkSession
    root = scratch_path(spark, "components")
    current, before, i = edges.toDF("a", "b").where("a <> b").distinct(), None, 0
    while True:
        current.write.parquet(f"{root}/round={i}")
        current = spark.read.parquet(f"{root}/round={i}")
        state = tuple(current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if i > 1:
            remove_scratch(spark, f"{root}/round={i - 2}")
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before, i = state, i + 1
        current = _small_star(_large_star(current)).where("a <> b").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): the smallest node of each connected component, nodes without edges included."""
    found = component_labels(edges.select("a", "b"))
    labels = nodes.select("node").join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node"), F.col("label").alias("component"), "size")


def artist_pagerank(df: DataFrame) -> DataFrame:
    """PageRank of artists in the graph of artists sharing playlists, weighted by shared playlists."""
    artists, sets = numbered_sets(item_pids(df, "artist_uri"))
    ranks = pagerank(artists.select(F.col("id").alias("node")), sets)
    return artists.join(ranks, F.col("id") == F.col("node")).select(F.col("item").alias("artist_uri"), "pagerank")


def artist_communities(df: DataFrame, min_together: int = 3) -> DataFrame:
    """Connected groups of artists linked by sharing at least `min_together` playlists."""
    artists, sets = numbered_sets(item_pids(df, "artist_uri"))
    # An artist and its commoner partners are connected; a link from each to the first of them says the same.
    linked = count_pairs(sets, min_together).withColumn("first", F.min("commoner").over(Window.partitionBy("rarer")))
    links = F.array(*[F.struct(F.col(c).alias("a"), F.col("first").alias("b")) for c in ("rarer", "commoner")])
    edges = linked.select(F.inline(links)).distinct()
    found = connected_components(artists.select(F.col("id").alias("node")), edges)
    # Ids ascend with the URIs, so the smallest id stands for the smallest URI.
    for column, name in (("node", "artist_uri"), ("component", "component_uri")):
        found = found.join(artists.select(F.col("id").alias(column), F.col("item").alias(name)), column)
    return found.select("artist_uri", F.col("component_uri").alias("component"), "size")
