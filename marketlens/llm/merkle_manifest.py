"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

Every row is a leaf. The leaves of a source form a tree in the order of doc_id, and the roots of the
sources form one more tree. A node is the digest of up to three consecutive nodes below it. Only
every fourth level is stored. To extract proofs, the levels between are computed again for one
aligned subtree at a time, from the stored nodes below it; each node's siblings go into the proofs,
and the recomputed nodes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ordering import numbered
from marketlens.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BRANCHES = 3
#: Levels from one stored level to the next, and how many nodes of the lower one share a node of the upper one.
STORED_EVERY = 4
SPAN = BRANCHES ** STORED_EVERY


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each as ``-`` if null, else as its length in bytes, a colon and its value.

    ``changed`` gives other values for some of the fields.
    """
    def encoded(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(encoded, FIELDS)), 256)


def _parents(nodes: Column) -> Column:
    """Digests of every three consecutive nodes."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / BRANCHES).cast("int") - 1)
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * BRANCHES + 1, F.lit(BRANCHES)), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """The aligned subtrees over a stored level: (tree, subtree, width, members, levels).

    ``levels`` has the digests of the stored level and of each level recomputed above it, up to the
    next stored one or to the root of the tree.
    """
    kept = [name for name in level.columns if name not in ("tree", "position", "width")]
    steps = sum(((F.col("width") > BRANCHES ** i).cast("int") for i in range(STORED_EVERY)), F.lit(0))
    return (level.groupBy("tree", F.expr(f"position div {SPAN}").alias("subtree"))
            .agg(F.max("width").alias("width"), F.sort_array(F.collect_list(F.struct("position", *kept))).alias("members"))
            .withColumn("levels", F.aggregate(
                F.slice(F.array(*map(F.lit, range(STORED_EVERY))), F.lit(1), steps), F.array(F.col("members.digest")),
                lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every stored level of all trees, from ``leaves`` (tree, position, width, digest, ...) to the roots.

    ``width`` is the number of nodes that a tree has on the level. A tree that has reached its root
    keeps it on the levels above.
    """
    levels = [leaves]
    while (levels[-1].agg(F.max("width")).first()[0] or 0) > 1:
        levels.append(materialize(
            _subtrees(levels[-1]).select(
                "tree", F.col("subtree").alias("position"), F.ceil(F.col("width") / SPAN).alias("width"),
                F.element_at(F.element_at("levels", -1), 1).alias("digest")), "merkle-level"))
    return levels


def _siblings(step: Column) -> Column:
    """What stands before and after a member's ancestor in its run, ``step`` levels above the stored one."""
    nodes = F.element_at("levels", step + 1)
    place = F.floor(F.col("member.position") % SPAN / F.element_at(
        F.array(*[F.lit(BRANCHES ** i) for i in range(STORED_EVERY)]), step + 1)).cast("int")
    own = place % BRANCHES
    return F.struct(F.array_join(F.slice(nodes, place - own + 1, own), "").alias("before"),
                    F.array_join(F.slice(nodes, place + 2, BRANCHES - 1 - own), "").alias("after"))


def proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with their ``proof``: for each level, the digests before and after the node's own.

    ``roots`` (tree, proof, ...) says how each tree's root is proven further up; its other columns are
    handed down to the leaves.
    """
    handed = [name for name in roots.columns if name not in ("tree", "proof")]
    above = roots.withColumn("subtree", F.lit(0).cast("long"))
    if len(levels) == 1:
        return levels[0].join(above.drop("subtree"), "tree")
    for level in reversed(levels[:-1]):
        steps = F.slice(F.array(*map(F.lit, range(STORED_EVERY))), F.lit(1), F.size("levels") - 1)
        below = (_subtrees(level).join(above, ["tree", "subtree"])
                 .select("tree", "levels", "proof", *handed, F.explode("members").alias("member"))
                 .select("tree", "member.*", *handed, F.concat(F.transform(steps, _siblings), "proof").alias("proof")))
        above = below.select("tree", F.col("position").alias("subtree"), "proof", *handed)
    return below


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Each leaf with its proof: the columns of ``leaves``, then subroot, root and proof.

    ``leaves`` has source, doc_id, leaf (from ``leaf_digest``) and any other sortable columns. Null sources
    form a tree of their own, the first. Rows that share a doc_id follow each other by their digest; a
    null doc_id comes first. An empty table has no root and gives no row.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    levels = stored_levels(numbered(rows, "tree", ["doc_id", "digest"], "merkle-leaves").drop("doc_id"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = stored_levels(numbered(subroots, "tree", ["name"], "merkle-subroots"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top = upper[-1].select("tree", nothing.alias("proof"), F.col("digest").alias("root"))
    roots = materialize(proofs(upper, top).select(F.col("name").alias("tree"), "proof", "root",
                                                  F.col("digest").alias("subroot")), "merkle-roots")
    return proofs(levels, roots).select("row.*", "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof, checked against a copy in which half of the texts have lost their line breaks.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified, proof). Losing the line breaks is a
    common accident when datasets are copied as text; a text without any stays the same and is verified.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))
                    ).otherwise(F.col("text"))
    proven = prove_rows(docs.select("source", "doc_id", leaf_digest().alias("leaf"), leaf_digest(text=copied).alias("copied")))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return (proven.withColumn("folded_root", folded_root(F.col("copied"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified"), "proof"))
