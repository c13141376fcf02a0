"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row is a leaf.  Up to ``FAN_OUT`` neighbouring nodes become the node above
them, named by the digest of their own digests, until one root per group
remains; the groups' roots are joined to one root in the same way.

The manifest is a content-addressed store: it maps a node's digest to its
children's digests.  It is kept in subtrees of ``LEVELS`` levels, one row each,
so that a tree of any size is built and read in a few steps, and no task holds
more than one subtree at a time.  A proof for a leaf descends from the root:
the digits of the leaf's rank say which child to follow, the other children are
collected, and the collected segments are reversed to lead from leaf to root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows
from tidewater.session import new_run_dir

FAN_OUT = 2
LEVELS = 10
WIDTH = FAN_OUT ** LEVELS

_STEPS = "array<struct<before: string, after: string>>"
_BUILT = pa.schema([
    ("tree", pa.binary()), ("rank", pa.int64()), ("digest", pa.string()), ("height", pa.int32()),
    ("children", pa.map_(pa.string(), pa.list_(pa.string())))])
_BUILT_SQL = "tree binary, rank long, digest string, height int, children map<string, array<string>>"


class Manifest(NamedTuple):
    """Where the stored subtrees lie, from the leaves up: those of the groups'
    trees, and those of the tree that joins the groups' roots."""

    groups: list[DataFrame]
    top: list[DataFrame]
    roots: DataFrame  # tree, digest and rank of each group's root


def digest(columns: list[Column]) -> Column:
    """The SHA-256 of a row's values as lower-case hex.

    Each value goes in as its number of UTF-8 bytes, a colon and its text, and
    a null as ``-``, so no two different rows have the same input."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def tree_key(group: Column) -> Column:
    """A group's name as bytes that sort as the group does, null first."""
    return F.coalesce(F.concat(F.lit(b"\x01"), group.cast("string").cast("binary")), F.lit(b""))


def _subtree(nodes: list[str], whole: bool) -> tuple[str, int, dict[str, list[str]]]:
    """The top of a run of nodes, its height, and the children of each node on
    the way.  A part of a larger tree always rises by all its levels."""
    children, height = {}, 0
    while len(nodes) > 1 or not whole and height < LEVELS:
        above = []
        for at in range(0, len(nodes), FAN_OUT):
            own = nodes[at:at + FAN_OUT]
            above.append(sha256("".join(own).encode()).hexdigest())
            children[above[-1]] = own
        nodes, height = above, height + 1
    return nodes[0], height, children


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Row by row, since each may hold a whole subtree."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _build(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Store the subtrees over ``nodes`` (tree, rank, digest) until every tree
    has one root.  Each step leaves one node for up to WIDTH."""
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = [x["digest"] for x in sorted(row["nodes"], key=lambda x: x["rank"])]
            top, height, children = _subtree(own, row["part"] == 0)
            yield from pa.Table.from_pylist(
                [{"tree": row["tree"], "rank": row["part"], "digest": top, "height": height,
                  "children": list(children.items())}], _BUILT).to_batches()

    spark, steps = nodes.sparkSession, []
    while not steps or not steps[-1].where("rank > 0").isEmpty():
        (nodes.groupBy("tree", F.expr(f"rank div {WIDTH}").alias("part"))
         .agg(F.collect_list(F.struct("rank", "digest")).alias("nodes"))
         .mapInArrow(subtrees, _BUILT_SQL).write.parquet(f"{path}/{len(steps)}"))
        steps.append(spark.read.schema(_BUILT_SQL).parquet(f"{path}/{len(steps)}"))
        nodes = steps[-1].select("tree", "rank", "digest")
    return steps


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (tree, rank, digest), where the ranks of each
    tree run from 0 without gaps.  Trees join in the order of their keys."""
    path = new_run_dir(leaves.sparkSession, "manifest")
    groups = _build(leaves.select("tree", "rank", "digest"), f"{path}/groups")
    roots = number_rows(groups[-1].select("tree", "digest"), [], ["tree"], "rank")
    top = _build(roots.select(F.lit(b"").alias("tree"), "rank", "digest"), f"{path}/top")
    return Manifest(groups, top, roots)


def _descend(steps: list[DataFrame], start: DataFrame, asked: DataFrame) -> DataFrame:
    """Follow each asked rank from its tree's root down to its leaf.

    ``start`` has tree, digest, path and further columns for each root; ``asked``
    has tree, rank and further columns for each leaf.  Ranks under one node share
    the way to it, so only the last step handles every leaf by itself."""
    given = [f for f in start.schema if f.name not in ("tree", "digest", "path")]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = {f.name: f.type for f in batch.schema}
            leaf = {f.name: f.type for f in kinds["requests"].value_type}
            schema = pa.schema(leaf | {c: kinds[c] for c in (*(f.name for f in given), "tree", "digest", "path")})
            for row in _rows([batch]):
                children, out = dict(row["children"]), []
                shared = {f.name: row[f.name] for f in given} | {"tree": row["tree"]}
                for request in row["requests"]:
                    node, segment = row["digest"], []
                    for level in reversed(range(row["height"])):
                        own, digit = children[node], request["rank"] // FAN_OUT ** level % FAN_OUT
                        segment.append({"before": "".join(own[:digit]), "after": "".join(own[digit + 1:])})
                        node = own[digit]
                    out.append(request | shared | {"digest": node, "path": segment[::-1] + row["path"]})
                yield from pa.Table.from_pylist(out, schema).to_batches()

    state = start.withColumn("part", F.lit(0).cast("long"))
    for number in reversed(range(len(steps))):
        step = asked if number == 0 else asked.select(
            "tree", F.expr(f"rank div {WIDTH ** number}").alias("rank")).distinct()
        own = [f for f in step.schema if f.name != "tree"]
        requests = (step.groupBy("tree", F.expr(f"rank div {WIDTH}").alias("part"))
                    .agg(F.collect_list(F.struct(*[f.name for f in own])).alias("requests")))
        store = steps[number].select("digest", "height", "children").dropDuplicates(["digest"])
        out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own + given)
        state = (state.join(requests, ["tree", "part"]).join(store, "digest")
                 .mapInArrow(follow, f"{out}, tree binary, digest string, path {_STEPS}"))
        if number:
            state = state.withColumnRenamed("rank", "part")
    return state


def prove(manifest: Manifest, asked: DataFrame) -> DataFrame:
    """The proof of every asked leaf: ``asked`` (tree, rank and further columns)
    with ``digest``, ``subroot``, ``root`` and ``path``.

    ``path`` leads from the leaf to the root; each step holds the digests that
    stand before and after the node among its parent's children.  Ranks beyond a
    tree's last leaf have no proof and fail the job."""
    root = manifest.top[-1].select("tree", "digest", F.col("digest").alias("root"),
                                   F.array().cast(_STEPS).alias("path"))
    groups = manifest.roots.select(F.lit(b"").alias("tree"), "rank", F.col("tree").alias("group"))
    subroots = (_descend(manifest.top, root, groups)
                .select(F.col("group").alias("tree"), "digest", F.col("digest").alias("subroot"), "root", "path"))
    return _descend(manifest.groups, subroots, asked)


def prove_rows(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang",
               offered: Column | None = None) -> DataFrame:
    """(id, digest, offered, subroot, root, path) of every row of a table.

    A leaf is the digest of ``columns``; each value of ``group_col`` has a tree of
    its own, with leaves in the order of ``id_col`` and then of their digests.
    Null groups and null ids count as values and come first.  Repeated rows are
    leaves of their own.  ``offered``, another digest of the row, is passed on,
    to be checked against the proof.  An empty table has no proofs."""
    leaves = docs.select(F.col(id_col).alias("id"), tree_key(F.col(group_col)).alias("tree"),
                         digest([F.col(c) for c in columns]).alias("leaf"),
                         (F.lit(None) if offered is None else offered).cast("string").alias("offered"))
    leaves = number_rows(leaves, ["tree"], ["id", "leaf"], "rank")
    manifest = build(leaves.withColumnRenamed("leaf", "digest"))
    return (prove(manifest, leaves.select("tree", "rank", "id", "offered"))
            .select(F.col("id").alias(id_col), "digest", "offered", "subroot", "root", "path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
