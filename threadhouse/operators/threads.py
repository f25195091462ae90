"""Reply trees and the author reply graph.

Every algorithm here is a short loop of joins and aggregations driven from
the driver; only counts and a few scalars travel back to it. Each round's
state is written with a reliable ``checkpoint`` (to the shared checkpoint
folder), which keeps plans short and lets a lost executor be recovered from
the last round instead of from the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_kept_author
from ..functions.records import POST_PREFIX
from ..session import ensure_checkpoint_dir

MAX_ROUNDS = 64
# Unresolved comments up to this count (counted every round) are broadcast,
# so the full state is streamed past them instead of being shuffled.
BROADCAST_ACTIVE = 500_000
# Label propagation always converges; this only guards against a runaway loop.
MAX_LABEL_ROUNDS = 10_000


def first_rows(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` with each of ``cols`` from its rows with the least ``dump_file``.

    Rows of one name normally agree; when rows of the same dump differ, every column takes
    its own least value that is present.
    """
    return df.groupBy(key).agg(*[
        F.min(F.struct("dump_file", F.col(c).isNull().alias("missing"), F.col(c).alias("value")))["value"].alias(c) for c in cols])


def reply_pairs(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Replies per (author, parent author): each comment once, joined to its parent.

    A comment's parent is the post or comment named by its ``parent_id``;
    both authors must be kept (not NULL and not ``[deleted]``).
    """
    nodes = first_rows(comments, "name", ["author", "parent_id"])
    parents = first_rows(posts, "name", ["author"]).unionByName(
        nodes.select("name", "author")
    ).select(F.col("name").alias("parent_id"), F.col("author").alias("parent_author"))
    pairs = nodes.join(parents, on="parent_id", how="inner").where(
        is_kept_author("author") & is_kept_author("parent_author")
    )
    return pairs.groupBy("author", "parent_author").agg(F.count(F.lit(1)).alias("replies"))


def thread_depth(comments: DataFrame) -> DataFrame:
    """Depth below the post and root post id of every distinct comment name.

    Pointer jumping: each unresolved comment keeps a pointer to an ancestor
    and the number of hops to it. Every round, a comment whose pointer reaches
    a resolved comment takes its depth and root; otherwise it jumps to that
    ancestor's pointer, doubling the distance covered. Chains of any length
    resolve in O(log depth) rounds. A round that resolves nothing leaves only
    comments caught in loops, which get NULL, as do chains ending at an id that
    is neither a post id nor a known comment.
    """
    spark = comments.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = first_rows(comments, "name", ["parent_id", "link_id"])
    nodes = nodes.checkpoint(eager=True)
    parent = F.col("parent_id")
    state = nodes.select(
        "name",
        F.when(parent.startswith(POST_PREFIX), F.lit("resolved"))
        .when(parent.isNull(), F.lit("dead"))
        .otherwise(F.lit("active")).alias("status"),
        parent.alias("ptr"),
        F.lit(1).alias("dist"),
        F.when(parent.startswith(POST_PREFIX), F.lit(1)).alias("depth"),
        F.when(parent.startswith(POST_PREFIX), parent).alias("root_id"),
    ).checkpoint(eager=True)
    active = state.where(F.col("status") == "active").count()
    for _ in range(MAX_ROUNDS):
        if active == 0:
            break
        a = state.where(F.col("status") == "active").alias("a")
        b = state.select(
            F.col("name").alias("b_name"), F.col("status").alias("b_status"), F.col("ptr").alias("b_ptr"),
            F.col("dist").alias("b_dist"), F.col("depth").alias("b_depth"), F.col("root_id").alias("b_root"),
        )
        if active <= BROADCAST_ACTIVE:
            # Each pointer names at most one state row (names are unique), so
            # an inner join plus the unmatched rest equals the outer join.
            matched = b.join(F.broadcast(a), F.col("a.ptr") == F.col("b_name"), "inner")
            unmatched = a.join(matched.select("name"), on="name", how="left_anti")
            joined = matched.unionByName(unmatched, allowMissingColumns=True)
        else:
            joined = a.join(b, F.col("a.ptr") == F.col("b_name"), "left")
        b_status = F.col("b_status")
        stepped = joined.select(
            "name",
            F.when(b_status.isNull() | (b_status == "dead"), F.lit("dead"))
            .when(b_status == "resolved", F.lit("resolved"))
            .otherwise(F.lit("active")).alias("status"),
            F.when(b_status == "active", F.col("b_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(b_status == "active", F.col("dist") + F.col("b_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(b_status == "resolved", F.col("dist") + F.col("b_depth")).alias("depth"),
            F.when(b_status == "resolved", F.col("b_root")).alias("root_id"),
        )
        state = state.where(F.col("status") != "active").unionByName(stepped).checkpoint(eager=True)
        still = state.where(F.col("status") == "active").count()
        if still == active:
            break  # what is left points into a loop
        active = still
    else:
        if active:
            raise RuntimeError(f"{active} comments are still without a depth after {MAX_ROUNDS} rounds")
    out = state.join(nodes, on="name")
    resolved = F.col("status") == "resolved"
    root = F.when(resolved, F.col("root_id"))
    return out.select(
        F.col("name").alias("comment_id"),
        F.col("link_id").alias("submission_id"),
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
        root.alias("root_id"),
        F.when(root.isNotNull(), root == F.col("link_id")).alias("consistent"),
    )


def thread_summary(comments: DataFrame, posts: DataFrame, depths: DataFrame) -> DataFrame:
    """Per post id referenced by comments: size, participants, deepest level, first reply delay."""
    rows = comments.where(F.col("link_id").isNotNull())
    per_thread = rows.groupBy(F.col("link_id").alias("submission_id")).agg(
        F.count_distinct("name").alias("comments"),
        F.count_distinct(F.when(is_kept_author("author"), F.col("author"))).alias("commenters"),
        F.min("created_utc").alias("first_comment"),
    )
    deepest = depths.groupBy("submission_id").agg(F.max("depth").alias("max_depth"))
    post_time = posts.groupBy(F.col("name").alias("submission_id")).agg(F.min("created_utc").alias("posted"))
    joined = per_thread.join(deepest, on="submission_id", how="left").join(post_time, on="submission_id", how="left")
    return joined.select(
        "submission_id", "comments", "commenters", F.col("max_depth").cast("int").alias("max_depth"),
        (F.col("first_comment") - F.col("posted")).alias("first_reply_seconds"),
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Least vertex name of each vertex's connected component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` (treated
    as undirected). Min-label propagation from a frontier: each round only the
    vertices whose label dropped in the previous round send it along their
    edges; a vertex that receives a smaller label takes it, and shortcuts to
    the label its new label carries. Labels only decrease and stay inside the
    component, so the loop ends when a round changes nothing. The frontier is
    counted every round and broadcast to the edge scan when it is small;
    aggregations by vertex have a partial step, so a vertex with very many
    neighbours is reduced on each task before the shuffle.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint(eager=True)
    changed = labels
    size = labels.count()
    for _ in range(MAX_LABEL_ROUNDS):
        if size == 0:
            return labels
        sent = changed.select(F.col("v").alias("src"), F.col("label").alias("sent"))
        if size <= BROADCAST_ACTIVE:
            sent = F.broadcast(sent)
        incoming = und.join(sent, on="src").groupBy(F.col("dst").alias("v")).agg(F.min("sent").alias("sent"))
        improved = incoming.join(labels, on="v").where(F.col("sent") < F.col("label")).select(
            "v", F.col("sent").alias("label"))
        # Shortcut: a vertex also takes the label its new label currently has.
        carried = labels.select(F.col("v").alias("label"), F.col("label").alias("carried"))
        improved = improved.join(carried, on="label", how="left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("carried"), F.col("label"))).alias("label"))
        changed = improved.checkpoint(eager=True)
        size = changed.count()
        if size == 0:
            return labels
        updates = changed.select("v", F.col("label").alias("new_label"))
        if size <= BROADCAST_ACTIVE:
            updates = F.broadcast(updates)
        labels = labels.join(updates, on="v", how="left").select(
            "v", F.coalesce(F.col("new_label"), F.col("label")).alias("label")).checkpoint(eager=True)
    raise RuntimeError("connected components did not converge")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-12, max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """Stationary ranks of a weighted directed graph (ranks sum to 1).

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
                             + rank mass of vertices without out-edges / N).
    The loop runs until the L1 change between checks is below ``tol``; ranks that
    haven't settled after ``max_iter`` rounds are an error. Edges are kept by source
    and with numbers for names, so a round shuffles only what flows along them.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    ids = vertices.select("v", F.monotonically_increasing_id().alias("id")).checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return vertices.select("v", F.lit(0.0).alias("rank"))
    source, target = (ids.select(F.col("v").alias(c), F.col("id").alias(f"{c}_id")) for c in ("src", "dst"))
    edges = edges.join(source, on="src").select(F.col("src_id").alias("src"), "dst", "w")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out_w, on="src").join(target, on="dst").select(
        "src", F.col("dst_id").alias("dst"), (F.col("w") / F.col("out")).alias("p")).checkpoint(eager=True)
    norm = norm.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist()
    norm.count()  # Only a filled cache tells the planner how it is partitioned.
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = ids.join(has_out, on="id", how="left").select(
        F.col("id").alias("v"), F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ).checkpoint(eager=True)
    try:
        ranks = _settled_ranks(ranks, norm, n, damping, tol, max_iter, check_every)
    finally:
        norm.unpersist()
    return ids.join(ranks.select(F.col("v").alias("id"), "rank"), on="id").select("v", "rank")


def _settled_ranks(ranks: DataFrame, norm: DataFrame, n: int, damping: float, tol: float,
                   max_iter: int, check_every: int) -> DataFrame:
    """Repeat the rounds of ``pagerank`` until the ranks settle."""
    it = 0
    while it < max_iter:
        prev = ranks
        for _ in range(check_every):
            dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
            flow = norm.join(ranks.select(F.col("v").alias("src"), "rank"), on="src").groupBy(
                F.col("dst").alias("v")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
            ranks = ranks.select("v", "has_out").join(flow, on="v", how="left").select(
                "v", "has_out",
                (F.lit((1.0 - damping) / n)
                 + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            ).checkpoint(eager=True)
            it += 1
        delta = ranks.join(prev.select("v", F.col("rank").alias("old")), on="v").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {delta} after {it} rounds")
