"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Every row is a leaf.  The leaves of one source, in the order of their ids, form a tree, and
the roots of all sources form the tree above.  A node is the SHA-256 digest of its children,
of which it has up to three.  A row's proof is the list of its siblings on the way up:
whoever holds it can recompute the dataset's root from the row alone.

1. Rows become digests at once; texts are never exchanged.
2. Leaves are numbered within their source and packed into blocks of 3**LEVELS leaves.
   Each block hashes its own subtree.
3. Blocks exchange subtree roots in rounds, as in a butterfly: in round r a block meets the
   blocks whose number differs only in digit r, written in base three.  All of them hash the
   same parent, so each block knows its siblings at every level when the last round ends, and
   nothing has to be sent back down.  A subtree at the end of a source may have fewer blocks
   than its neighbours; its blocks then answer for the missing ones too.

NULL, in any column, has a leaf text of its own.  Rows without a source form the first
source, rows without an id come first in it.  Repeated rows are separate, equal leaves.  A
node with a single child is hashed as well; a source with one row has no siblings of its
own.  An empty table has no rows and no root.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.texts import id_remainder, map_rows, read_documents
from wayline.operators.ids import block_offsets, written_copy

FANOUT = 3
LEVELS = 6  # levels hashed inside a block: 729 leaves
CHUNK = 5000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<before: string, after: string>>"


def leaf_hash(values: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def node_hash(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


# --- trees ---------------------------------------------------------------------------

def block_levels(leaves: list[str], height: int | None) -> list[list[str]]:
    """The nodes of a block, level by level from the leaves to its root.

    A block that is the whole tree has no fixed ``height``: it ends when one node remains.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        nodes = levels[-1]
        levels.append([node_hash(nodes[k:k + FANOUT]) for k in range(0, len(nodes), FANOUT)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands before and after a leaf's ancestors, from the leaf upwards."""
    path = []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        path.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + FANOUT])))
        place //= FANOUT
    return path


def blocks_of(leaves: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    """``tree, block, n_blocks, leaves``: the rows of every tree in order, packed into blocks.

    ``order`` must tell all rows of a tree apart.
    """
    numbered = block_offsets(leaves.withColumn("n", F.lit(1)), list(dict.fromkeys(["tree", *order, *payload])))
    trees = numbered.groupBy("tree").agg(F.min("block_offset").alias("first"), F.count("*").alias("size"))
    # Leaves meet their tree in chunks of consecutive ones, so a large source is spread.
    chunked = trees.withColumn("chunk", F.explode(F.sequence(
        F.floor(F.col("first") / CHUNK), F.floor((F.col("first") + F.col("size") - 1) / CHUNK))))
    place, size = F.col("block_offset") - F.col("first"), FANOUT ** LEVELS
    return numbered.withColumn("chunk", F.floor(F.col("block_offset") / CHUNK)).join(chunked, ["tree", "chunk"]).select(
        "tree", F.floor(place / size).alias("block"), F.ceil(F.col("size") / size).alias("n_blocks"),
        F.struct(place.alias("place"), *payload).alias("leaf"),
    ).groupBy("tree", "block", "n_blocks").agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))


def exchange_roots(blocks: DataFrame) -> DataFrame:
    """``tree, block, root, path``: every block's tree root and the siblings above it.

    ``blocks`` holds ``tree, block, n_blocks`` and ``root``, the root of the block's subtree.
    """
    state = blocks.select("tree", "block", "n_blocks", "root", F.array().cast(PATH).alias("path"))
    largest = blocks.agg(F.max("n_blocks")).first()[0] or 1
    span = 1  # blocks in a full subtree
    while span < largest:
        subtree, low = F.floor(F.col("block") / span), F.col("block") % span
        digit, there = subtree % FANOUT, F.least(F.lit(span), F.col("n_blocks") - subtree * span)
        # The first subtree of a group has no earlier siblings that could miss a partner.
        step = F.when(digit == 0, F.lit(span)).otherwise(there)
        sent = state.select(
            "tree", "n_blocks", F.floor(subtree / FANOUT).alias("parent"),
            F.explode(F.sequence(low, F.lit(span - 1).cast("long"), step)).alias("low"),
            F.struct(digit.alias("digit"), low.alias("own_low"), "block", "root", "path").alias("node"))
        met = sent.groupBy("tree", "n_blocks", "parent", "low").agg(
            F.sort_array(F.collect_list("node")).alias("nodes"))
        roots = F.transform("nodes", lambda node: node["root"])
        opened = met.select("tree", "n_blocks", "low", F.posexplode("nodes").alias("at", "node"), roots.alias("roots"))
        before, after = (F.array_join(part, "") for part in (
            F.slice("roots", F.lit(1), F.col("at")), F.slice("roots", F.col("at") + 2, F.lit(FANOUT))))
        joined = F.struct(before.alias("before"), after.alias("after"))
        done = F.col("n_blocks") <= span
        state = opened.where(F.col("node.own_low") == F.col("low")).select(
            "tree", "node.block", "n_blocks",
            F.when(done, F.col("node.root")).otherwise(F.sha2(F.array_join("roots", ""), 256)).alias("root"),
            F.when(done, F.col("node.path")).otherwise(F.array_append("node.path", joined)).alias("path"))
        span *= FANOUT
    return state.select("tree", "block", "root", "path")


def block_roots(blocks: DataFrame) -> DataFrame:
    height = LEVELS

    def hash_blocks(source):
        for tree, block, n_blocks, leaves in source:
            yield tree, block, n_blocks, block_levels(leaves, None if n_blocks == 1 else height)[-1][0]

    digests = F.transform("leaves", lambda leaf: leaf["digest"]).alias("digests")
    return map_rows(blocks.select("tree", "block", "n_blocks", digests), hash_blocks,
                    "tree string, block long, n_blocks long, root string", batch_rows=50)


# --- the manifest --------------------------------------------------------------------

def leaf_proofs(blocks: DataFrame, above: DataFrame, payload: dict[str, str]) -> DataFrame:
    """One row per leaf: ``digest``, the ``payload`` columns (name to type), and what
    ``above`` says of its block, with the siblings inside the block added to ``path``."""
    height, extra = LEVELS, [name for name in above.columns if name not in ("tree", "block", "path")]

    def prove(source):
        for leaves, n_blocks, path, *rest in source:
            levels = block_levels([leaf["digest"] for leaf in leaves], None if n_blocks == 1 else height)
            path = [(level["before"], level["after"]) for level in path]
            for place, leaf in enumerate(leaves):
                yield (leaf["digest"], *(leaf[name] for name in payload), *rest, siblings(levels, place) + path)

    types = ["digest string", *(f"`{name}` {kind}" for name, kind in payload.items()),
             *(f"{name} string" for name in extra), f"path {PATH}"]
    return map_rows(blocks.join(above, ["tree", "block"]).select("leaves", "n_blocks", "path", *extra),
                    prove, ", ".join(types))


def merkle_proofs(rows: DataFrame, digest_col: str = "leaf", id_col: str = "doc_id",
                  source_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, digest, subroot, root, path`` and the columns ``keep`` for every row.

    ``digest_col`` holds the rows' leaves.  ``path`` lists, from the leaf upwards, the
    siblings before and after each ancestor as joined digests.  ``subroot`` is the root of the
    row's source.
    """
    leaves = written_copy(rows.select(
        # Sources sort by their bytes, a missing one first.
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("tree"),
        F.col(id_col).alias("doc_id"), F.col(digest_col).alias("digest"),
        *(F.col(name).alias(f"keep_{k}") for k, name in enumerate(keep)),
        F.monotonically_increasing_id().alias("row")), "leaves")
    payload = {name: kind for name, kind in leaves.dtypes if name not in ("tree", "digest", "row")}
    blocks = written_copy(blocks_of(leaves, ["doc_id", "digest", "row"], [
        "digest", *payload]), "blocks")
    within = written_copy(exchange_roots(block_roots(blocks)), "sources")

    subroots = within.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    top = written_copy(blocks_of(subroots, ["source"], ["digest", "source"]), "blocks")
    of_source = leaf_proofs(top, exchange_roots(block_roots(top)), {"source": "string"}).select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("top_path"))
    above = within.drop("root").join(of_source, "tree").withColumn(
        "path", F.concat("path", "top_path")).drop("top_path")
    return leaf_proofs(blocks, above, payload).select(
        "doc_id", "digest", "subroot", "root", "path",
        *(F.col(f"keep_{k}").alias(name) for k, name in enumerate(keep)))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings: that of the dataset, unless the
    leaf or a sibling isn't the original one."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and a trial of it: half of them are checked after their
    line breaks were removed, so every text that had any must fail."""
    docs = read_documents(spark, tables_dir)
    changed = [F.replace("text", F.lit("\n"), F.lit("")) if name == "text" else F.col(name) for name in FIELDS]
    rows = docs.select("doc_id", "source", leaf_hash([F.col(name) for name in FIELDS]).alias("leaf"),
                       F.when(id_remainder("doc_id", 2) == 0, leaf_hash(changed)).alias("changed"))
    proofs = merkle_proofs(rows, keep=("changed",))
    siblings_text = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    checked = proofs.withColumn("folded_root", folded_root(F.coalesce("changed", "digest"), F.col("path")))
    return checked.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings_text, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
