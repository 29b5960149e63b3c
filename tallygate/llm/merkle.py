"""Merkle manifest for a dataset: a single root digest and an inclusion proof for every row.

Each group's rows are the leaves of a binary tree, and the group roots are the leaves of a top-level tree (`crown`).
A parent node is the SHA-256 of the concatenated hex digests of its one or two children.

No task needs a whole tree in memory. Trees are split into aligned subtrees (blocks), whose roots are the leaves of
the next tier. Each block is serialized as one value in van Emde Boas layout: the top half of its levels first, then
each subtree below, recursively. A leaf-to-root path therefore touches few pages or cache lines, whatever their size.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import literal, to_named_columns
from tallygate.llm import arrays
from tallygate.llm.corpus import map_batches, exclude_columns
from tallygate.operators.distributed.joins import (
    broadcast_if_small,
    filter_by_ids,
    skew_join,
)
from tallygate.operators.distributed.ordering import Earlier, with_running_aggregates
from tallygate.sinks.folders import Folder, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_HEIGHT = 10

# Nodes are stored as hex digests. Missing nodes in a partial final block are empty.
_NODE_DTYPE = np.dtype("S64")
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"
_PROOF_COLUMNS = ("leaf", "subroot", "root", "proof")
_BLOCK_KEYS = ["tree", "block"]
_BLOCKS_SCHEMA = "tree bigint, width bigint, block bigint, top string, nodes binary"
_SUMMARY_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The `root` digest, each row's position (`entries`), and the blocks of the group trees and the top-level tree.

    Tiers are ordered from the leaves up. `root` is None for an empty dataset.
    """

    root: str | None
    block_height: int
    entries: DataFrame
    tiers: Sequence[DataFrame]
    crown: Sequence[DataFrame]

    def proofs(self, condition: str = "true") -> DataFrame:
        """Return the kept columns, `leaf`, `subroot`, `root` and `proof` of rows whose `kept` matches `condition`.

        A proof has one step per level from the leaf to the root: the sibling `before` or `after` the node, if any.
        """
        root_proof = self.crown[-1].selectExpr(
            *_BLOCK_KEYS, "top AS subroot", f"{_EMPTY_PROOF} AS proof"
        )
        subroots = self.tiers[-1].selectExpr(
            "0L AS tree", "tree AS position", "struct(tree, block, top) AS row"
        )
        subroot_proofs = self._descend(self.crown, subroots, root_proof).selectExpr(
            "row.tree", "row.block", "row.top AS subroot", "proof"
        )
        target_leaves = self.entries.filter(condition).selectExpr(
            "tree", "position", "struct(kept, leaf) AS row"
        )
        return self._descend(self.tiers, target_leaves, subroot_proofs).selectExpr(
            "row.kept.*",
            "row.leaf",
            "subroot",
            f"string({literal(self.root)}) AS root",
            "proof",
        )

    def write(self, out_dir: str) -> None:
        """Write the manifest to a new directory. The summary file containing the root is written last."""
        folder = Folder(self.entries.sparkSession, out_dir)
        self.entries.write.parquet(f"{folder.uri}/entries")
        for tier_index, blocks in enumerate([*self.tiers, *self.crown]):
            blocks.write.parquet(
                f"{folder.uri}/blocks-{tier_index}", compression="zstd"
            )
        sizes = {
            "block_height": self.block_height,
            "tiers": len(self.tiers),
            "crown": len(self.crown),
        }
        folder.write_text(_SUMMARY_FILE, json.dumps({"root": self.root, **sizes}))

    @classmethod
    def read(cls, spark: SparkSession, out_dir: str) -> Manifest:
        """Load a saved manifest, which can generate proofs without the original dataset."""
        summary = json.loads(Folder(spark, out_dir).read_text(_SUMMARY_FILE))
        tier_count = summary["tiers"]
        entries = spark.read.parquet(f"{out_dir}/entries")
        blocks = [
            spark.read.parquet(f"{out_dir}/blocks-{tier_index}")
            for tier_index in range(tier_count + summary["crown"])
        ]
        return cls(
            summary["root"],
            summary["block_height"],
            entries,
            blocks[:tier_count],
            blocks[tier_count:],
        )

    def _descend(
        self,
        tiers: Sequence[DataFrame],
        target_leaves: DataFrame,
        block_proofs: DataFrame,
    ) -> DataFrame:
        """Build proofs for `target_leaves` in the first tier, given the `block_proofs` of the last tier."""
        if len(tiers) > 1:
            block_roots = tiers[0].selectExpr(
                "tree", "block AS position", "struct(tree, block) AS row"
            )
            block_proofs = self._descend(tiers[1:], block_roots, block_proofs).select(
                "row.*", "subroot", "proof"
            )
        offset_expr = f"position % {1 << self.block_height} AS place"
        targets_by_block = target_leaves.groupBy(
            "tree",
            *to_named_columns(block=f"shiftright(position, {self.block_height})"),
        ).agg(*to_named_columns(asked=f"collect_list(struct({offset_expr}, row))"))
        blocks = (
            targets_by_block.join(tiers[0], _BLOCK_KEYS)
            .join(block_proofs, _BLOCK_KEYS)
            .selectExpr(
                "asked.row AS rows",
                "subroot",
                "proof",
                "asked.place AS places",
                "nodes",
            )
        )
        schema = blocks.selectExpr(
            "rows", "subroot", "proof", "array(proof) AS steps"
        ).schema.toNullable()
        steps_by_block = map_batches(blocks, _read_blocks, schema)
        steps_by_leaf = steps_by_block.selectExpr(
            "subroot", "proof", "inline(arrays_zip(rows, steps)) AS (row, own)"
        )
        return steps_by_leaf.selectExpr("row", "subroot", "concat(own, proof) AS proof")


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    order_by: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Build a manifest over the `fields` of `docs`. Texts are hashed map-side, so only their digests are shuffled.

    Groups are sorted ascending, nulls first. Their rows are sorted by `order_by`, nulls last, then by leaf digest.
    Every row is a leaf, including duplicates. Null and empty fields hash differently. `block_height` affects no digest.
    """
    if block_height < 1:
        raise ValueError("A block needs at least two leaves.")
    leaves = docs.selectExpr(
        f"struct(`{group_by}` AS name) AS part",
        f"struct(`{order_by}` IS NULL AS is_last, `{order_by}` AS key) AS rank",
        f"{leaf_digest(*(f'`{name}`' for name in fields))} AS leaf",
        "monotonically_increasing_id() AS serial",
        f"struct({', '.join(f'`{name}`' for name in exclude_columns(keep, *_PROOF_COLUMNS))}) AS kept",
    )
    entries, tree_count, max_width = _index_leaves(stored(leaves))
    tiers = _build_tiers(entries, max_width, block_height)
    subroots = tiers[-1].selectExpr(
        "0L AS tree", f"{tree_count}L AS width", "tree AS position", "top AS leaf"
    )
    top_level_tiers = _build_tiers(subroots, tree_count, block_height)
    return Manifest(
        top_level_tiers[-1].selectExpr("max(top)").first()[0],
        block_height,
        entries,
        tiers,
        top_level_tiers,
    )


def verify_copies(
    docs: DataFrame, copy_column: str = "copy", block_height: int = BLOCK_HEIGHT
) -> DataFrame:
    """Return each document's proof, the root recomputed from its copy (`folded_root`) and a `verified` flag.

    `copy_column` names a struct column holding the `FIELDS` from another copy of the dataset.
    """
    copy_digest = leaf_digest(*(f"`{copy_column}`.{name}" for name in FIELDS))
    docs_with_digest = docs.selectExpr(*FIELDS, f"{copy_digest} AS claimed")
    proofs = build_manifest(
        docs_with_digest, keep=["doc_id", "claimed"], block_height=block_height
    ).proofs()
    return proofs.selectExpr(
        "doc_id",
        *_PROOF_COLUMNS,
        f"{root_from_proof('claimed', 'proof')} AS folded_root",
        "folded_root = root AS verified",
    )


def diff_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return the rows that differ between two dataset versions: their `leaf`, `kept` struct and net count `change`.

    An updated row appears as its old leaf with -1 and its new leaf with 1. Both manifests must cover the same fields
    and keep the same columns. Neither dataset is read, and rows in blocks with unchanged roots are not shuffled.
    """

    def compute_net_changes(
        old_df: DataFrame, new_df: DataFrame, key: str, **aggregations: str
    ) -> DataFrame:
        deltas = old_df.selectExpr("*", "-1 AS change").union(
            new_df.selectExpr("*", "1 AS change")
        )
        return (
            deltas.groupBy(key)
            .agg(*to_named_columns(**aggregations, change="sum(change)"))
            .filter("change <> 0")
        )

    def get_changed_block_entries(manifest: Manifest) -> DataFrame:
        blocks = broadcast_if_small(
            filter_by_ids(
                manifest.tiers[0].select(*_BLOCK_KEYS, "top"), changed_roots
            ).select(_BLOCK_KEYS)
        )
        entries = manifest.entries.selectExpr(
            "*", f"shiftright(position, {manifest.block_height}) AS block"
        )
        return filter_by_ids(entries, blocks).select("leaf", "kept")

    changed_roots = broadcast_if_small(
        compute_net_changes(
            before.tiers[0].select("top"), after.tiers[0].select("top"), "top"
        ).select("top")
    )
    return compute_net_changes(
        get_changed_block_entries(before),
        get_changed_block_entries(after),
        "leaf",
        kept="min(kept)",
    )


def leaf_digest(*values: str) -> str:
    """Build SQL for a row's leaf digest. Each value is encoded as `<byte length>:<text>`, or `-` if null."""
    encoded = (
        f"coalesce(concat(string(octet_length(string({value}))), ':', string({value})), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(encoded)}), 256)"


def root_from_proof(leaf: str, proof: str) -> str:
    """Build SQL that recomputes the root digest from a leaf and its proof."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def veb_index(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Map each node `index` at `depth` to its offset in the van Emde Boas layout of a full tree with `levels` levels."""
    offset = np.zeros_like(index)
    while levels > 1:
        top_levels = levels // 2
        if depth < top_levels:
            levels = top_levels
        else:
            levels = levels - top_levels
            depth = depth - top_levels
            offset += 2**top_levels - 1 + (index >> depth) * (2**levels - 1)
            index = index & (2**depth - 1)
    return offset


def _index_leaves(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the leaves with their `tree`, tree `width` and `position`, plus the tree count and the maximum width.

    Leaves are range-partitioned evenly regardless of group skew, and offsets are derived from per-partition counts.
    """
    sort_keys = ("part", "rank", "leaf", "serial")
    sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_exprs = (
        "spark_partition_id() AS slice",
        "monotonically_increasing_id() AS place",
    )
    numbered_leaves = stored(
        sorted_leaves.selectExpr("part", "leaf", "kept", *position_exprs)
    )
    partition_stats = (
        numbered_leaves.groupBy("part", "slice")
        .agg(*to_named_columns(first_place="min(place)", size="count(*)", crown="0"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY part) AS width",
            "sum(size) OVER (PARTITION BY part ORDER BY slice) AS reached",
        )
    )
    partition_stats = with_running_aggregates(
        partition_stats,
        ["crown"],
        ["part", "slice"],
        tree=Earlier("sum", "int(reached = width)"),
    )
    offset_expr = "reached - size - first_place AS offset"
    partition_stats = broadcast_if_small(
        partition_stats.selectExpr(
            "part", "slice", "coalesce(tree, 0) AS tree", "width", offset_expr
        )
    )
    entries = skew_join(numbered_leaves, partition_stats, ["part", "slice"]).selectExpr(
        "tree", "width", "place + offset AS position", "leaf", "kept"
    )
    return (
        entries,
        *partition_stats.selectExpr(
            "coalesce(max(tree) + 1, 0)", "coalesce(max(width), 0)"
        ).first(),
    )


def _build_tiers(
    leaves: DataFrame, max_width: int, block_height: int
) -> list[DataFrame]:
    """Build and store tiers from `(tree, width, position, leaf)` rows. Completed trees propagate as one-node blocks."""
    leaves_by_block = leaves.groupBy(
        "tree",
        "width",
        *to_named_columns(block=f"shiftright(position, {block_height})"),
    ).agg(
        *to_named_columns(
            leaves="array_join(sort_array(collect_list(struct(position, leaf))).leaf, '')"
        )
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_index, (width, leaf_digests) in enumerate(
                zip(batch["width"], batch["leaves"])
            ):
                nodes = _build_block(
                    leaf_digests.as_py().encode(),
                    min(block_height, (width.as_py() - 1).bit_length()),
                )
                yield [
                    *batch[row_index : row_index + 1].columns[:3],
                    [nodes[0].decode()],
                    [nodes.tobytes()],
                ]

    blocks = stored(map_batches(leaves_by_block, build_blocks, _BLOCKS_SCHEMA))
    if max_width <= 1 << block_height:
        return [blocks]
    block_roots = blocks.selectExpr(
        "tree",
        f"shiftright(width - 1, {block_height}) + 1 AS width",
        "block AS position",
        "top AS leaf",
    )
    return [
        blocks,
        *_build_tiers(block_roots, ((max_width - 1) >> block_height) + 1, block_height),
    ]


def _build_block(level: bytes, height: int) -> np.ndarray:
    """Build a block's node array, root first, from its concatenated leaf digests."""
    nodes = np.zeros(2 ** (height + 1) - 1, _NODE_DTYPE)
    pair_size = 2 * _NODE_DTYPE.itemsize
    for depth in range(height, -1, -1):
        digests = np.frombuffer(level, _NODE_DTYPE)
        nodes[veb_index(height + 1, depth, np.arange(len(digests)))] = digests
        level = "".join(
            hashlib.sha256(level[offset : offset + pair_size]).hexdigest()
            for offset in range(0, len(level), pair_size)
        ).encode()
    return nodes


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row_index, (leaf_indices, nodes) in enumerate(
            zip(batch["places"], batch["nodes"])
        ):
            steps = _steps(
                np.frombuffer(nodes.as_buffer(), _NODE_DTYPE),
                leaf_indices.values.to_numpy(),
            )
            yield [
                *batch[row_index : row_index + 1].columns[:3],
                arrays.to_list_array(steps, np.array([0, len(steps)])),
            ]


def _steps(nodes: np.ndarray, leaf_indices: np.ndarray) -> pa.ListArray:
    """Return the sibling digests along the path from each given leaf to the block root."""
    height = len(nodes).bit_length() - 1
    path = leaf_indices[:, None] >> np.arange(height)
    siblings = np.zeros(path.shape, _NODE_DTYPE)
    for level in range(height):
        siblings[:, level] = nodes[
            veb_index(height + 1, height - level, path[:, level] ^ 1)
        ]
    sides = [
        pa.array(np.where(path % 2 == side, siblings, b"").ravel()).cast(pa.string())
        for side in (1, 0)
    ]
    return arrays.to_list_array(
        pa.StructArray.from_arrays(sides, ["before", "after"]),
        height * np.arange(len(leaf_indices) + 1),
    )
