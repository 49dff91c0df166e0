"""Jaccard similarity join on the word n-gram sets of documents, using MinHash banding.

1. Compute a sketch of each text. Texts with identical sets collapse into one node, so the join
   cost does not grow with the number of exact duplicates.
2. Shuffle nodes by band hash and verify those that share a bucket against their full sets (see
   ``tiles``). This produces link counts and a spanning forest rather than all matching pairs.
3. Use the connected components of the forest as the clusters.

Buckets, groups and neighbour lists are never capped.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import apply_to_texts, as_lists, as_struct, lengths_to_offsets
from cupel.llm.components import connected_components
from cupel.llm.frames import (
    document_key,
    with_document_key,
    aggregate_by_key,
    sanitize_text,
)
from cupel.llm.minhash import compute_band_hashes, iter_ngram_sets
from cupel.llm.tiles import JaccardJoinConfig, find_verified_links
from cupel.operators.groups import dedupe_by_key
from cupel.workspace import materialize, staged


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``n_links`` and ``class_size``.

    ``n_links`` counts the other rows a document is linked to, including identical texts and
    duplicate rows. A cluster is a connected component, identified by its minimum non-null
    ``doc_id``. Texts without words have no links, and texts shorter than ``n`` words link only to
    exact duplicates. Rows with null or duplicate ids are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    return _assign_clusters(docs, config).select(
        F.col("key.doc_id").alias("doc_id"),
        F.col("first.doc_id").alias("class_id"),
        "n_links",
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each cluster. Duplicate rows are also dropped."""
    drop_keys = materialize(
        _assign_clusters(docs, config)
        .filter(F.col("key") != F.col("first"))
        .select("key")
    )
    # Match the key types exactly so deduplication and the anti join share one document shuffle.
    keyed_docs = with_document_key(docs).withColumn(
        "key", F.col("key").cast(drop_keys.schema["key"].dataType)
    )
    deduped = dedupe_by_key(
        keyed_docs, ["key"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return deduped.join(drop_keys.distinct(), "key", "anti").select("row.*")


def _assign_clusters(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``key``, minimum cluster key ``first``, ``n_links`` and ``class_size``."""
    texts = docs.select(document_key(), sanitize_text().alias("text"))
    sketches = materialize(_compute_sketches(texts, config))
    nodes = (
        sketches.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size", "bands")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    with staged(nodes) as nodes:
        links = find_verified_links(texts, nodes, config)
        forest = links.filter(F.col("parent") < F.col("node")).select("node", "parent")
        members = (
            nodes.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .filter(F.col("links").isNotNull() | (F.col("copies") > 1))
            .join(connected_components(forest), "node", "left")
            .select(
                "fingerprint",
                "key",
                "copies",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("parent", "node").alias("root"),
            )
        )
        aggregations = F.min("key").alias("first"), F.sum("copies").alias("class_size")
        clusters = members.join(
            aggregate_by_key(members, "root", *aggregations), "root"
        )
        clusters = materialize(
            clusters.select("fingerprint", "first", "n_links", "class_size")
        )
    return sketches.join(clusters, "fingerprint", "left").select(
        "key",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def _compute_sketches(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    banding = config.banding()

    def sketch_batch(batch: pa.Array) -> pa.Array:
        ngram_sets = list(iter_ngram_sets(batch, config.n))
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        bands = compute_band_hashes(
            [ngrams for ngrams in ngram_sets if len(ngrams)], banding
        )
        return as_struct(
            fingerprint=pa.array(
                [blake2b(ngrams, digest_size=16).digest() for ngrams in ngram_sets]
            ),
            size=sizes,
            bands=as_lists(
                bands.ravel(), lengths_to_offsets(banding.bands * (sizes > 0))
            ),
        )

    schema = "struct<fingerprint: binary, size: long, bands: array<long>>"
    sketches = texts.select(
        "key", apply_to_texts(sketch_batch, "text", schema).alias("sketch")
    )
    return sketches.select("key", "sketch.*")
