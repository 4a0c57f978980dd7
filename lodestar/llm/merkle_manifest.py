"""A manifest of a dataset as a Merkle tree, with a proof for every document.

Each language has a tree of its own over its documents, and the roots of these trees are the
leaves of one more tree. Nodes are joined in runs of eight. A tree is worked on in blocks
of 4096 neighbouring nodes, four levels at a time: first every block is reduced to its
node, and so on upwards; then the nodes outside a block that its proofs need come
back down and meet the block's own leaves, so that one task per block finishes the proofs.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.order import rank_in_group

ARITY = 8
#: Levels that a block covers.
LEVELS = 4
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars")
#: Steps of a proof: level by level a run of sibling digests and the node's place in it; ``top`` above the language's root.
STEPS = "tree string, number long, top boolean, level int, place int, run string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def replaced(run: str, place: int, node: str) -> str:
    """A run of digests with ``node`` at ``place``; without it if ``node`` is empty."""
    return run[: DIGEST * place] + node + run[DIGEST * (place + 1):]


def reduce_block(nodes: list[str], number: int) -> tuple[list[list[str]], str]:
    """The runs of each level of a block, lowest first, and the node above them.

    Blocks after a tree's first one always have all levels, as other blocks have; the first
    one stops at a single node, which a full block reaches at the same height.
    """
    runs = []
    while len(runs) < LEVELS if number else len(nodes) > 1:
        runs.append(["".join(nodes[at: at + ARITY]) for at in range(0, len(nodes), ARITY)])
        nodes = [digest(run) for run in runs[-1]]
    return runs, nodes[0]


def local_steps(runs: list[list[str]], at: int) -> list[tuple[int, str]]:
    """Place and run at each level for the node ``at`` a position in its block."""
    return [(at // ARITY**k % ARITY, level[at // ARITY ** (k + 1)]) for k, level in enumerate(runs)]


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("number") / ARITY**LEVELS).alias("block"))


def block_nodes(nodes: DataFrame) -> DataFrame:
    """One node for every block of ``nodes``, in the same columns."""

    def shrink(key, block):
        _, node = reduce_block(block.sort_values("number")["node"].tolist(), key[1])
        return pd.DataFrame({"tree": [key[0]], "number": [key[1]], "node": [node]})

    return _by_block(nodes.select("tree", "number", "node")).applyInPandas(shrink, "tree string, number long, node string").checkpoint()


def outer_steps(nodes: DataFrame, top: bool = False) -> DataFrame:
    """The steps of a proof (``STEPS``) from every node up to the root of all.

    ``nodes`` has ``tree``, ``number`` (its rank in the tree) and ``node``.
    """

    def extend(key, block, outer):
        block = block.sort_values("number")
        runs, _ = reduce_block(block["node"].tolist(), key[1])
        steps = [(n, top, k, *step) for at, n in enumerate(block["number"]) for k, step in enumerate(local_steps(runs, at))]
        steps = pd.DataFrame(steps, columns=["number", "top", "level", "place", "run"])
        above = block[["number"]].merge(outer.drop(columns="number").assign(level=outer["level"] + LEVELS), how="cross")
        return pd.concat([steps, above]).assign(tree=key[0])[["tree", "number", "top", "level", "place", "run"]]

    if not nodes.where("number > 0").isEmpty():
        outer = outer_steps(block_nodes(nodes), top)
        return _by_block(nodes).cogroup(outer.groupBy("tree", "number")).applyInPandas(extend, STEPS)
    if top:
        return nodes.sparkSession.createDataFrame([], STEPS)
    # Every tree is down to its root. The roots, in order, are the leaves of the tree above.
    roots = rank_in_group(nodes.select(F.lit("").alias("all"), "tree", "node"), "all", ["tree"], "rank").checkpoint()
    outer = outer_steps(roots.select(F.col("all").alias("tree"), F.col("rank").alias("number"), "node"), top=True)
    return roots.select("tree", "rank").join(outer.withColumnRenamed("number", "rank").drop("tree"), "rank").select(
        "tree", F.lit(0).cast("long").alias("number"), "top", "level", "place", "run")


def check_against_manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check each document's received text against it.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, and in the column
    named ``received`` the text as it arrived. A leaf is the SHA-256 of the five values, each
    as its length in bytes, a colon and the value, or ``-`` if it is null. Leaves stand in the
    order of their ids, nulls first, then digests; repeated rows are leaves of their own.
    Languages stand in the order of their bytes, null first.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``proof_sha256`` (of the
    sibling digests from bottom to top), ``folded_root`` (what the received text and the
    siblings lead to) and ``verified`` (whether that is the root).
    """

    def field(name: str):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    def leaf(text: str):
        return F.sha2(F.concat(*map(field, FIELDS), field(text)), 256)

    leaves = docs.select(
        F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"), "doc_id", leaf("text").alias("node"),
        (F.when(~F.col(received).eqNullSafe(F.col("text")), leaf(received)) if received != "text" else F.lit(None).cast("string")).alias("changed"))
    leaves = rank_in_group(leaves, "tree", ["doc_id", "node"], "number").withColumn("doc_id", F.col("doc_id").cast("string")).checkpoint()

    def finish(key, block, outer):
        block, outer = block.sort_values("number"), outer.sort_values(["top", "level"])
        runs, node = reduce_block(block["node"].tolist(), key[1])
        above = list(zip(outer["place"], outer["run"]))
        subroot = root = node
        for is_top, run in zip(outer["top"], outer["run"]):
            root = digest(run)
            subroot = subroot if is_top else root
        siblings = "".join(replaced(run, place, "") for place, run in above)
        proofs, folded = [], []
        for at, node in enumerate(block["changed"].fillna(block["node"])):
            steps = local_steps(runs, at)
            proofs.append(digest("".join(replaced(run, place, "") for place, run in steps) + siblings))
            for place, run in steps + above:
                node = digest(replaced(run, place, node))
            folded.append(node)
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": subroot, "root": root, "proof_sha256": proofs, "folded_root": folded})

    found = _by_block(leaves).cogroup(outer_steps(block_nodes(leaves)).groupBy("tree", "number")).applyInPandas(
        finish, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("verified", F.col("folded_root") == F.col("root"))
