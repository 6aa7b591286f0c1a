"""Merkle manifest of a dataset: a single root hash that covers every row, and a short inclusion proof per row.

The rows of each group form a tree whose root is the group's subroot, and the subroots form a top-level tree. Trees
are split into tiles of a few levels. The tile roots of one tier are the input nodes of the next, so a task never holds
more than one tile and its path to the root, regardless of the size or number of groups. Only digests are shuffled,
never document text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from railtide.functions.numbers import integer_divide
from railtide.llm.frames import materialize_with_row_key
from railtide.llm.midstates import ParentNode, Tile, fold
from railtide.operators.ordering import with_preceding_total
from railtide.schemas import require_columns
from railtide.scratch import materialize
from railtide.sources.filesystem import read_text, require_path, write_text

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
TILE_LEVELS = 3

_MANIFEST_FILENAME = "manifest.json"
_PATH_SCHEMA = "array<struct<run: string, slot: long>>"
_AUDIT_SCHEMA = (
    "doc_id long, copies long, leaf string, subroot string, proof array<struct<left: string, right: string>>, "
    "folded_root string"
)
_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    length_prefixed = [concat(octet_length(value), lit(":"), value) for value in values]
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def root_from_proof(proof: Column, fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Recompute the root from a row's fields and its ``proof`` from ``Manifest.verify``. A null proof returns null.

    This lets a consumer verify rows and their proofs against a published root without access to the manifest.
    """
    leaf = leaf_digest(fields)
    return aggregate(
        proof, leaf, lambda acc, step: sha2(concat(step.left, acc, step.right), 256)
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if it is empty) and the materialized tables used to build inclusion proofs.

    ``entries`` holds each row's ``doc_id``, ``leaf``, ``tree`` and ``position``. ``tiles`` holds the lowest tier.
    """

    entries: DataFrame
    tiles: DataFrame
    root: str | None
    fields: Sequence[str]
    fan_out: int
    tile_levels: int

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return one verification result per row of ``docs``, which may be any subset of the dataset or of a copy.

        ``leaf``, ``subroot``, ``root`` and ``proof`` are the manifest's values for the row's ``doc_id``. The proof
        lists the ``left`` and ``right`` siblings at each level up to the root. ``folded_root`` is recomputed from the
        proof and the row's current content, and ``verified`` is true if it equals the root.

        If the manifest has duplicate or null ids, a row is checked against the first entry with the same digest,
        falling back to the first with the same id. A row with an unknown id gets only nulls and the root, and fails
        verification. Duplicate rows get the same result. Other columns are ignored. Empty input gives an empty result.
        """
        leaf_counts = (
            _hash_leaves(docs, self.fields)
            .groupBy("doc_id", "leaf")
            .agg(count("*").alias("copies"))
        )
        claims = materialize(
            self._placed(materialize(leaf_counts, "presented-leaves")), "claims"
        )
        tile_size = self.fan_out**self.tile_levels
        position = col("entry.position")
        matched = claims.filter(position.isNotNull()).withColumn(
            "tile", integer_divide(position, tile_size)
        )
        claims_by_tile = matched.groupBy("entry.tree", "tile", "part").agg(
            collect_list(
                struct(
                    "doc_id", "copies", "leaf", (position % tile_size).alias("place")
                )
            ).alias("claims")
        )
        tiles = claims_by_tile.join(self.tiles.hint("merge"), ["tree", "tile"])
        proofs = tiles.mapInArrow(
            partial(_compute_proofs, fan_out=self.fan_out), _AUDIT_SCHEMA
        )
        unmatched = claims.filter(position.isNull()).select("doc_id", "copies")
        root = lit(self.root).cast("string")
        verified = coalesce(col("folded_root") == root, lit(False))
        return _explode_copies(
            proofs.unionByName(unmatched, allowMissingColumns=True), tile_size
        ).select(
            "doc_id",
            "leaf",
            "subroot",
            root.alias("root"),
            "proof",
            "folded_root",
            verified.alias("verified"),
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of each manifest entry that is missing or modified in ``docs``."""
        return self.entries.select("doc_id", "leaf").exceptAll(
            _hash_leaves(docs, self.fields)
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a folder that does not already contain one. The metadata and root are written last."""
        self.entries.write.parquet(f"{folder}/entries")
        self.tiles.write.parquet(f"{folder}/tiles")
        metadata = {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, DataFrame)
        }
        write_text(
            self.entries.sparkSession,
            f"{folder}/{_MANIFEST_FILENAME}",
            json.dumps(metadata),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Read a saved manifest."""
        metadata = json.loads(
            read_text(
                spark, require_path(spark, f"{folder}/{_MANIFEST_FILENAME}", "manifest")
            )
        )
        return cls(
            spark.read.parquet(f"{folder}/entries"),
            spark.read.parquet(f"{folder}/tiles"),
            **metadata,
        )

    def _placed(self, leaf_counts: DataFrame) -> DataFrame:
        """Add the manifest ``entry`` to check each distinct row against, and a ``part`` salt to spread skewed ids."""
        first_entry = F.min(struct("tree", "position")).alias("entry")
        entries_by_leaf = self.entries.groupBy("leaf").agg(first_entry)
        joined = leaf_counts.join(entries_by_leaf.hint("merge"), "leaf", "left")
        # Wrap the id in a struct for a null-safe join: unlike a bare null, a struct containing null equals itself.
        join_key = struct("doc_id").alias("identity")
        entries_by_id = self.entries.groupBy(join_key).agg(
            first_entry, count("*").alias("namesakes")
        )
        changed = joined.filter(col("entry").isNull()).select(
            *leaf_counts.columns, join_key
        )
        salt = pmod(
            xxhash64("leaf"), ceil(col("namesakes") / self.fan_out**self.tile_levels)
        )
        changed = changed.join(
            entries_by_id.hint("merge"), "identity", "left"
        ).withColumn("part", salt)
        unchanged = joined.filter(col("entry").isNotNull()).withColumn("part", lit(0))
        return unchanged.unionByName(changed.select(*unchanged.columns))


def build_manifest(
    docs: DataFrame,
    group: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    fan_out: int = FAN_OUT,
    tile_levels: int = TILE_LEVELS,
) -> Manifest:
    """Build a Merkle manifest with one leaf per row, computed by ``leaf_digest`` over the full values of ``fields``.

    Within a ``group``, leaves are sorted by ``doc_id`` (nulls first) and then by digest; duplicate rows each get a
    leaf. Until one node remains, every ``fan_out`` consecutive nodes are hashed into a parent, as is a shorter final
    run, even of a single node. Subroots are sorted by the bytes of their group value (nulls first) and hashed into the
    root the same way. Null and empty fields hash differently. Other columns are ignored, and digests do not depend on
    row order or ``tile_levels``.
    """
    if fan_out < 2 or tile_levels < 1:
        raise ValueError(
            "a parent needs room for 2 children or more, and a tile needs at least 1 level"
        )
    require_columns(docs, [group], "the corpus")
    # Encode the group as a non-null key that preserves its sort order.
    tree_key = coalesce(concat(lit("="), col(group).cast("string")), lit(""))
    leaves = materialize_with_row_key(
        _hash_leaves(docs, fields, tree_key.alias("tree")), "leaves"
    )
    entries = materialize(
        _with_positions(leaves, ["doc_id", "leaf", "row_key"]).drop("row_key"),
        "manifest-entries",
    )
    tiers = _build_tiers(
        entries.withColumnRenamed("leaf", "digest"), fan_out, tile_levels
    )

    subroots = reduce(DataFrame.union, (tier.filter("is_top") for tier in tiers))
    subroots = subroots.select(
        lit("").alias("tree"), col("tree").alias("branch"), "digest"
    )
    subroots = materialize(_with_positions(subroots, ["branch"]), "subroots")
    top_tiers = _build_tiers(subroots, fan_out, tile_levels)
    root_df = top_tiers[-1].select(
        "tree",
        col("digest").alias("subroot"),
        array().cast(_PATH_SCHEMA).alias("above"),
    )
    paths = _node_paths(
        _with_paths(top_tiers, root_df, fan_out, tile_levels), fan_out, tile_levels
    ).drop("subroot")
    subroot_paths = subroots.join(paths, ["tree", "position"]).select(
        col("branch").alias("tree"), col("digest").alias("subroot"), "above"
    )
    tiles = materialize(
        _with_paths(
            tiers, materialize(subroot_paths, "subroot-paths"), fan_out, tile_levels
        ),
        "manifest-tiles",
    )
    root = next((row.subroot for row in root_df.collect()), None)
    return Manifest(
        entries.drop("width"), tiles, root, list(fields), fan_out, tile_levels
    )


def _hash_leaves(
    docs: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    require_columns(docs, dict.fromkeys(["doc_id", *fields]), "the corpus")
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(fields).alias("leaf"),
        *extra_cols,
    )


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``position`` in its ``tree`` and the tree's ``width``, using range partitioning."""
    partitioned = materialize(
        nodes.repartitionByRange("tree", *order_by).withColumn(
            "range", spark_partition_id()
        ),
        "ranges",
    )
    one = lit(1)
    numbered = with_preceding_total(
        partitioned, ["tree"], order_by, col("range"), one, {"width": one}
    )
    return numbered.withColumnRenamed("preceding", "position").drop("range")


def _build_tiers(nodes: DataFrame, fan_out: int, tile_levels: int) -> list[DataFrame]:
    """Materialize the tiers of tiles over numbered nodes, lowest first. ``is_top`` marks each tree's root tile."""

    @arrow_udf("string")
    def hash_tile(runs: pa.Array, levels: pa.Array) -> pa.Array:
        tiles = zip(runs.cast(pa.large_binary()).to_pylist(), levels.to_pylist())
        return pa.array(
            [Tile(run, fan_out, height).top for run, height in tiles], pa.string()
        )

    tile_size = fan_out**tile_levels
    width = col("width")
    tiers = []
    tile_index = integer_divide(col("position"), tile_size)
    levels = sum((width > fan_out**level).cast("int") for level in range(tile_levels))
    ordered_digests = array_join(
        sort_array(collect_list(struct("position", "digest"))).digest, ""
    )
    while not tiers or not nodes.isEmpty():
        tiles = nodes.groupBy("tree", tile_index.alias("tile"), "width").agg(
            ordered_digests.alias("nodes")
        )
        tile_cols = {
            "levels": levels,
            "is_top": width <= tile_size,
            "digest": hash_tile("nodes", levels),
        }
        tiers.append(materialize(tiles.withColumns(tile_cols), "tiles"))
        nodes = (
            tiers[-1]
            .filter(~col("is_top"))
            .select(
                "tree",
                col("tile").alias("position"),
                integer_divide(width + (tile_size - 1), tile_size).alias("width"),
                "digest",
            )
        )
    return tiers


def _with_paths(
    tiers: Sequence[DataFrame], tree_roots: DataFrame, fan_out: int, tile_levels: int
) -> DataFrame:
    """Return the lowest tier with each tile's ``subroot`` and ``above`` path, propagated down from ``tree_roots``."""
    resolved = None
    for tier in reversed(tiers):
        tiles = tier.filter("is_top").join(tree_roots, "tree")
        if resolved is not None:
            inherited_paths = _node_paths(
                resolved, fan_out, tile_levels
            ).withColumnRenamed("position", "tile")
            tiles = tiles.unionByName(
                tier.join(inherited_paths.hint("merge"), ["tree", "tile"])
            )
        resolved = tiles.select("tree", "tile", "nodes", "levels", "subroot", "above")
    return resolved


def _node_paths(tiles: DataFrame, fan_out: int, tile_levels: int) -> DataFrame:
    """Explode tiles into one row per node, with its ``tree``, ``position``, ``subroot`` and ``above`` path."""

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tile in _load_tiles(batches, fan_out):
            yield pa.record_batch(
                {
                    "tree": [row["tree"]] * len(tile),
                    "position": [
                        row["tile"] * fan_out**tile_levels + index
                        for index in range(len(tile))
                    ],
                    "subroot": [row["subroot"]] * len(tile),
                    "above": pa.array(
                        [
                            [(parent.run, slot) for parent, slot in tile.path(index)]
                            for index in range(len(tile))
                        ],
                        pa.list_(pa.struct({"run": pa.string(), "slot": pa.int64()})),
                    ),
                }
            )

    return tiles.mapInArrow(
        compute_paths,
        f"tree string, position long, subroot string, above {_PATH_SCHEMA}",
    )


def _load_tiles(
    batches: Iterator[pa.RecordBatch], fan_out: int
) -> Iterator[tuple[Mapping, Tile]]:
    """Yield each row with its rebuilt ``Tile``. Hash states are not serializable, so recompute them once per tile."""
    for batch in batches:
        for row_index in range(len(batch)):
            row = batch.slice(row_index, 1).to_pylist()[0]
            above = [
                (ParentNode(step["run"].encode()), step["slot"])
                for step in row["above"]
            ]
            yield row, Tile(row["nodes"].encode(), fan_out, row["levels"], above)


def _compute_proofs(
    batches: Iterator[pa.RecordBatch], fan_out: int
) -> Iterator[pa.RecordBatch]:
    for row, tile in _load_tiles(batches, fan_out):
        claims = row["claims"]
        paths = [tile.path(claim["place"]) for claim in claims]
        roots = [
            fold(path, claim["leaf"].encode()) for path, claim in zip(paths, claims)
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array([claim["doc_id"] for claim in claims], pa.int64()),
                "copies": [claim["copies"] for claim in claims],
                "leaf": pa.array(
                    [tile.node(claim["place"]) for claim in claims], pa.string()
                ),
                "subroot": [row["subroot"]] * len(claims),
                "proof": pa.array(
                    [
                        [parent.siblings[slot] for parent, slot in path]
                        for path in paths
                    ],
                    _PROOF_TYPE,
                ),
                "folded_root": pa.array(roots, pa.string()),
            }
        )


def _explode_copies(df: DataFrame, chunk_size: int) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to avoid building one large array."""
    chunks = df.withColumn(
        "done", explode(sequence(lit(0), col("copies") - 1, lit(chunk_size)))
    )
    copies_in_chunk = least(col("copies") - col("done"), lit(chunk_size))
    return chunks.withColumn("done", explode(sequence(lit(1), copies_in_chunk)))
