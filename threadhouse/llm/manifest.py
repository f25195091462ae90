"""Merkle manifest: proves that a document belongs to a data set, unchanged.

Every row becomes a leaf, a digest of its fields. Each group of rows (a language, say)
has its tree: every run of eight neighbours becomes one node of the next level, until one
is left. The trees' roots are the leaves of one more tree. Fixed-offset ``lag`` and ``lead``
columns supply a node's siblings, and the first node of a run hashes the parent. A row keeps
the siblings on its way up; with them anyone can recompute the root from the row alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadhouse.llm.columns import lower_ascii, read_documents
from threadhouse.session import ensure_checkpoint_dir, new_run_dir

FAN_OUT = 8
#: Fields of a document's digest, in order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields: ``-`` for null, else the size in bytes, ``:`` and the value."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on the way up, from left to right at each level."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), ""), 256)


def _number(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add a leaf's ``pos`` in its tree and the tree's ``size``, without gathering a tree in one task.

    Leaves are saved in sorted ranges, because a range cut anew could differ.
    """
    spark, folder = leaves.sparkSession, new_run_dir(leaves.sparkSession, "manifest")
    leaves.repartitionByRange("tree", order[0]).sortWithinPartitions("tree", *order).withColumn(
        "_at", F.monotonically_increasing_id()).write.parquet(folder)
    saved = spark.read.parquet(folder).withColumn("_range", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = saved.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        "tree", "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(tree).alias("size"))
    return saved.join(ranges, ["tree", "_range"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``before`` and ``after`` a node in its run; offsets outside its slots add nothing."""
    slot, run = F.pmod("pos", F.lit(FAN_OUT)), F.floor(F.col("pos") / FAN_OUT)
    length = F.least(F.lit(FAN_OUT), F.col("size") - F.col("run") * FAN_OUT)
    order = Window.partitionBy("tree", "run").orderBy("pos")
    nodes = nodes.withColumns({"slot": slot, "run": run})
    before = [F.when(F.col("slot") >= k, F.lag("digest", k).over(order)) for k in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(F.col("slot") + k < length, F.lead("digest", k).over(order)) for k in range(1, FAN_OUT)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of every level as ``tree, pos, size, digest``; a tree ends at the level where its size is 1."""
    levels = [leaves.select("tree", "pos", "size", "digest")]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        levels.append(_with_siblings(levels[-1].where("size > 1")).where("slot = 0").select(
            "tree", F.col("run").alias("pos"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest")).checkpoint())
        largest = -(-largest // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree, with its level."""
    tops = [nodes.where("size = 1").select("tree", "digest", F.lit(level).alias("level")) for level, nodes in enumerate(levels)]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def _descend(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add to every leaf what ``above`` holds for its tree, its ``path`` lengthened by the siblings below.

    ``above`` has a row for each tree: ``tree, level`` of its top, ``path`` from there on, and more columns.
    """
    carried = [c for c in above.columns if c not in ("tree", "level", "path")]
    up = None
    for level in range(len(levels) - 1, -1, -1):
        ended = above.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("run"), "path", *carried)
        up = ended if up is None else up.unionByName(ended)
        nodes = _with_siblings(levels[level] if level else leaves).join(up.withColumnRenamed("path", "upper"), ["tree", "run"])
        side = F.array(F.struct("before", "after"))
        nodes = nodes.withColumn("path", F.when(F.col("size") > 1, F.concat(side, "upper")).otherwise(F.col("upper")))
        up = nodes.select("tree", F.col("pos").alias("run"), "path", *carried) if level else nodes
    return up.drop("run", "slot", "before", "after", "upper", "pos", "size", "tree")


def build_manifest(docs: DataFrame, key: str = "doc_id", group: str = "lang", fields: list[str] | None = None,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """``key, leaf, subroot, root, path`` for every row, and the ``extra`` columns.

    ``subroot`` is the root of the row's group, ``path`` the siblings on the way to ``root``
    as ``array<struct<before, after>>``. Rows of a group go by ``key``, null first; equal keys
    go by digest, so repeated rows are leaves of their own and row order never matters.
    A null group comes first. Columns outside ``fields`` count for nothing; an empty table stays
    empty. Digests and nodes are saved in the shared folder, so a lost executor costs one step.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder, extra = new_run_dir(spark, "leaves"), extra or {}
    # "=" keeps the groups' order and an empty name apart from none.
    docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("_key"),
        row_digest([F.col(c) for c in fields or FIELDS]).alias("digest"),
        *[column.alias(f"_extra_{name}") for name, column in extra.items()]).write.parquet(folder)
    leaves = _number(spark.read.parquet(folder), ["_key", "digest"])
    levels = _climb(leaves)
    tops = _tops(levels).checkpoint()

    groups = _number(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.col("level").alias("top")), ["group"])
    upper = _climb(groups)
    root = _tops(upper).select("tree", "level", F.col("digest").alias("root"),
                               F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = _descend(groups, upper, root).select(
        F.col("group").alias("tree"), F.col("top").alias("level"), "path", "root", F.col("digest").alias("subroot")).checkpoint()
    return _descend(leaves, levels, above).select(
        F.col("_key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path",
        *[F.col(f"_extra_{name}").alias(name) for name in extra])


def verify_rows(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add the ``folded_root`` that follows from ``leaf`` and whether it is the manifest's."""
    return manifest.withColumn("folded_root", fold(leaf, F.col("path"))).withColumn("verified", F.col("folded_root") == F.col("root"))


def tamper_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents of a folder, checked against rows of which a third are altered.

    The altered rows have their text in lower case; those without a capital letter stay valid.
    """
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    fields = [lower_ascii(F.col(c)) if c == "text" else F.col(c) for c in FIELDS]
    manifest = build_manifest(read_documents(spark, data_dir), extra={"altered_leaf": F.when(altered, row_digest(fields))})
    checked = verify_rows(manifest, F.coalesce("altered_leaf", "leaf"))
    return checked.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified")
