"""Self-join documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one node. Nodes that share a MinHash band are candidates.
2. Candidates are grouped by their largest LSH bucket and split into blocks of bounded size. A tile
   is one block, or two blocks that share a bucket. Every candidate pair belongs to exactly one
   tile, so a huge cluster of near-duplicates is spread over many tasks and pairs are never
   materialized as rows.
3. Within each tile, the Bayesian test in `minhash` prunes pairs using only their signatures.
4. Texts are shuffled to a tile only for the remaining pairs, to compute exact similarities. Each
   tile emits a link count and one spanning edge per node. The connected components of those edges
   are the duplicate clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from backthen.functions.columns import column
from backthen.llm.minhash import SimilarityConfig
from backthen.llm.runtime import Workspace, prepare_workers, clean_text, workspace
from backthen.llm.words import to_numpy
from backthen.operators.components import connected_components
from backthen.operators.skew import salted_join
from backthen.stores.scratch import materialize

BLOCK_BYTES = 4 << 20
# Overhead added to each text's size, so one limit bounds both a block's bytes and its pair count.
_BYTES_PER_NODE = 8 << 10
_TILE_KEYS = ["low_block", "high_block"]


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return `(doc_id, class_id, n_links, n_copies)` for every row.

    Two rows are linked if their texts are identical or meet the similarity threshold. `n_links` is
    the row's number of links, `n_copies` is the number of rows with identical text (including
    itself), and `class_id` is the smallest id in its connected component. `block_bytes` controls
    task size and never affects the result.

    Null text is treated as empty, and a text without words is linked only to its exact duplicates.
    Duplicate rows count as copies of each other. Rows with a null id are included, but `class_id`
    is null only if the cluster has no other id. Extra columns are ignored, and empty input returns
    no rows.
    """
    with workspace(docs.sparkSession) as ws:
        signatures, texts = _cluster_texts(docs, similarity, id, text, block_bytes, ws)
        stats = texts.select(
            "digest", col("first.id").alias("class_id"), "n_links", "n_copies"
        )
        result = salted_join(
            signatures.select("doc_id", "digest"), stats, "digest", spread_by="doc_id"
        )
        return materialize(result.drop("digest"), "classes")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` cluster, by smallest id, preserving all columns."""
    with workspace(docs.sparkSession) as ws:
        _, texts = _cluster_texts(docs, similarity, id, text, BLOCK_BYTES, ws)
        root_keys = materialize(
            texts.filter("name = first").select(*_lookup_key_columns("name")), "winners"
        )
    return (
        _deduplicate_by_lookup_key(docs, id, text, struct("*"))
        .join(root_keys, root_keys.columns)
        .select("row.*")
    )


def _cluster_texts(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id: str,
    text: str,
    block_bytes: int,
    ws: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and each distinct text's link count and cluster root (`first`).

    A text's `name` is a struct of its smallest id and its digest. It sorts by id with nulls last.
    """
    signatures = ws.table(_compute_signatures(docs, similarity, id, text), "signatures")
    min_id = F.min("doc_id")
    node_key = struct(min_id.isNull().alias("unnamed"), min_id.alias("id"), "digest")
    texts = signatures.groupBy("digest", "signature", "load").agg(
        node_key.alias("name"), count("*").alias("n_copies")
    )
    texts = ws.table(texts.withColumn("node", monotonically_increasing_id()), "texts")

    candidates = _assign_tiles(texts, similarity, block_bytes, ws).join(texts, "node")
    filtered_candidates = ws.table(
        _prune_candidates(candidates, similarity), "survivors"
    )
    candidates_with_text = filtered_candidates.select(
        "*", *_lookup_key_columns("name")
    ).join(
        _deduplicate_by_lookup_key(docs, id, text, clean_text(text)),
        ["id_hash", "digest"],
    )
    links = ws.table(_verify_candidates(candidates_with_text, similarity), "verified")

    components = connected_components(links.select("name", "root")).toDF(
        "name", "first"
    )
    degrees = links.groupBy("name").agg(F.sum("n_links").alias("n_links"))
    clustered_texts = texts.join(
        degrees.join(components, "name"), "name", "left"
    ).select(
        "digest",
        "name",
        coalesce("first", "name").alias("first"),
        (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        "n_copies",
    )
    return signatures, clustered_texts


def _digest(text: str) -> Column:
    return unhex(substring(sha2(clean_text(text), 256), 1, 32)).alias("digest")


def _lookup_key_columns(key_col: str) -> list[Column]:
    return [
        xxhash64(f"{key_col}.id").alias("id_hash"),
        col(f"{key_col}.digest").alias("digest"),
    ]


def _deduplicate_by_lookup_key(
    docs: DataFrame, id: str, text: str, payload: Column
) -> DataFrame:
    """Keep one `payload` per id and text. Keying on the id avoids skew from duplicated texts."""
    keyed = docs.select(
        xxhash64(column(id)).alias("id_hash"), _digest(text), payload.alias("row")
    )
    return keyed.dropDuplicates(["id_hash", "digest"])


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, id: str, text: str
) -> DataFrame:
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                map(similarity.signature, similarity.shingles(batch)), pa.binary()
            )

    prepare_workers(docs.sparkSession)
    cleaned_docs = docs.select(
        column(id).alias("doc_id"), clean_text(text).alias("text")
    )
    return cleaned_docs.select(
        "doc_id",
        _digest("text"),
        arrow_udf(compute_minhash, "binary")("text").alias("signature"),
        (octet_length("text").cast("long") + _BYTES_PER_NODE).alias("load"),
    )


def _assign_tiles(
    texts: DataFrame, similarity: SimilarityConfig, block_bytes: int, ws: Workspace
) -> DataFrame:
    """Return `(low_block, high_block, block, node)` for each tile where a node has a candidate."""
    band_bytes = 2 * similarity.band_size
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    node_buckets = texts.filter(length("signature") > 0).select(
        "node", "load", explode(array(*band_hashes)).alias("bucket")
    )
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    members = ws.table(
        salted_join(node_buckets, shared_buckets, "bucket", spread_by="node"), "buckets"
    )

    primary_buckets = members.groupBy("node", "load").agg(
        F.max(struct("count", "bucket"))["bucket"].alias("home"),
        collect_list("bucket").alias("buckets"),
    )
    primary_buckets = ws.table(primary_buckets, "homes")
    split_counts = primary_buckets.groupBy("home").agg(
        ceil(F.sum("load") / block_bytes).alias("splits")
    )
    block_id = xxhash64("home", pmod(xxhash64("node"), "splits"))
    bucket_blocks = (
        salted_join(primary_buckets, split_counts, "home", spread_by="node")
        .select("node", block_id.alias("block"), explode("buckets").alias("bucket"))
        .groupBy("bucket", "block")
        .agg(collect_list("node").alias("nodes"))
    )
    bucket_blocks = ws.table(bucket_blocks, "cells")
    return (
        bucket_blocks.join(
            bucket_blocks.select("bucket", col("block").alias("other")), "bucket"
        )
        .groupBy("block", "other")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .select(
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
            "block",
            explode("nodes").alias("node"),
        )
    )


def _prune_candidates(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prune each tile's pairs by signature and return the nodes that still have a pair.

    Each node carries a bitmap of its candidate neighbors with a higher node id in that tile.
    """

    def prune_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        packed = b"".join(to_numpy(tile["signature"]))
        signatures = np.frombuffer(packed, "<u2").reshape(len(tile), -1)
        pairs = np.triu(similarity.share_a_band(signatures), 1)
        if tile["low_block"][0] != tile["high_block"][0]:
            blocks = to_numpy(tile["block"])
            pairs &= blocks[:, None] != blocks[None, :]
        pair_mask = np.zeros_like(pairs)
        pair_mask[similarity.prune(signatures, *pairs.nonzero())] = True
        node_mask = pair_mask.any(axis=0) | pair_mask.any(axis=1)
        bitmaps = pa.array(
            map(bytes, np.packbits(pair_mask[node_mask][:, node_mask], axis=1)),
            pa.binary(),
        )
        return (
            tile.select(output_cols)
            .filter(node_mask)
            .append_column("partners", bitmaps)
        )

    output_cols = [*_TILE_KEYS, "node", "name", "n_copies"]
    schema = candidates.select(*output_cols, col("signature").alias("partners")).schema
    tiles = candidates.select(*output_cols, "block", "signature").groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(prune_tile, schema)


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Check exact similarity and return `(name, root, n_links)` for each linked node in a tile.

    `root` identifies the node's connected component within that tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        packed = np.frombuffer(b"".join(to_numpy(tile["partners"])), np.uint8)
        pairs = np.unpackbits(packed.reshape(len(tile), -1), axis=1).nonzero()
        left, right = similarity.verify(tile["row"].combine_chunks(), *pairs)
        src = np.concatenate((left, right))
        dst = np.concatenate((right, left))
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, src, to_numpy(tile["n_copies"])[dst])
        node_keys = tile["name"].combine_chunks()
        roots = node_keys.take(_find_component_roots(node_keys, src, dst))
        return pa.table({"name": node_keys, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    schema = candidates.selectExpr("name", "name AS root", "n_copies AS n_links").schema
    tiles = candidates.select(
        *_TILE_KEYS, "node", "name", "n_copies", "partners", "row"
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(verify_tile, schema)


def _find_component_roots(
    node_keys: pa.StructArray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node in a tile, return the index of the smallest key in its connected component."""
    order = to_numpy(
        pc.sort_indices(
            node_keys, [(field.name, "ascending") for field in node_keys.type]
        )
    )
    ranks = np.argsort(order)
    while (ranks[src] != ranks[dst]).any():
        np.minimum.at(ranks, src, ranks[dst])
        ranks = ranks[order[ranks]]
    return order[ranks]
