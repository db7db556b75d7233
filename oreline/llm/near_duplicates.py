"""Near-duplicate detection: MinHash LSH candidates are verified by signature, then by exact Jaccard similarity.

The pairs within a bucket are never enumerated. Instead:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader, its minimum id. This connects most groups in linear time.
3. Buckets that still contain several components are split into blocks. Tasks compare pairs of blocks (tiles), skip
   documents that are already connected, and return only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.llm.batches import map_batches
from oreline.llm.components import connected_components
from oreline.llm.minhash import MinHash
from oreline.llm.words import blocks, append_newline
from oreline.operators.joins import join_null_safe, prepare_lookup, with_join_hint
from oreline.scratch import materialize, stored

BLOCK_BYTES = 2 << 20
LINK_SCHEMA = "one long, other long"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept`` for each row.

    A text that is null or has no words has no shingles and matches nothing. Rows that share an id are treated as one
    document, using the text with the most shingles. A row with a null id matches nothing, has no component and is
    kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), append_newline("text").alias("text")
    )
    sketches = stored(_compute_sketches(texts, minhash, with_sets=False), "sketches")
    members = stored(_with_representatives(sketches), "members")
    representatives = members.filter("doc_id = representative").select(
        "doc_id", "fingerprint"
    )
    buckets = _find_candidate_buckets(
        sketches.join(representatives, ["doc_id", "fingerprint"]).dropDuplicates(
            ["doc_id"]
        )
    )

    candidates = texts.join(
        prepare_lookup(buckets.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    sets = _compute_sketches(candidates, minhash, with_sets=True).join(
        representatives, ["doc_id", "fingerprint"], "left_semi"
    )
    sets = stored(
        sets.select("doc_id", "signature", "shingles").dropDuplicates(["doc_id"]),
        "shingles",
    )

    roots = connected_components(_link_to_leaders(buckets, sets, minhash))
    extra_edges = materialize(
        _link_within_buckets(buckets, roots, sets, minhash, block_bytes)
    )
    if extra_edges.count():
        roots = connected_components(roots.union(extra_edges))

    grouped = members.join(
        roots.toDF("representative", "root"), "representative", "left"
    )
    component = F.coalesce("root", "representative", "doc_id")
    is_canonical = component.eqNullSafe(F.col("doc_id"))
    all_docs = sketches.select("doc_id", "n_shingles").join(grouped, "doc_id", "left")
    return all_docs.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row with the minimum id from each group in ``near_duplicate_groups``, preserving all columns."""
    id_counts = near_duplicate_groups(docs, minhash).groupBy("doc_id", "kept").count()
    affected_ids = materialize(
        id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)").drop("count")
    )
    deduped = docs.join(
        with_join_hint(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = affected_ids.filter("kept").select("doc_id")
    if repeated_ids.count():
        deduped = deduped.unionByName(
            docs.join(
                with_join_hint(repeated_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduped.to(docs.schema)


def _compute_sketches(texts: DataFrame, minhash: MinHash, with_sets: bool) -> DataFrame:
    """Compute each shingle set's size and 128-bit fingerprint, plus either its buckets or its signature and contents."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = list(minhash.shingle_sets(block["text"]))
            signatures = np.stack([minhash.signature(shingles) for shingles in sets])
            columns = {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            }
            if with_sets:
                columns["signature"] = [signature.tobytes() for signature in signatures]
                columns["shingles"] = [shingles.tobytes() for shingles in sets]
            else:
                offsets = np.arange(len(sets) + 1) * minhash.bands
                columns["buckets"] = pa.ListArray.from_arrays(
                    offsets, minhash.buckets(signatures).ravel()
                )
            yield pa.record_batch(columns)

    extra_fields = (
        "signature binary, shingles binary" if with_sets else "buckets array<long>"
    )
    return map_batches(
        texts,
        sketch_batches,
        f"doc_id long, n_shingles long, fingerprint binary, {extra_fields}",
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Map each document that has shingles to its fingerprint and the minimum id with that fingerprint."""
    fingerprint = F.max(F.struct("n_shingles", "fingerprint"))["fingerprint"].alias(
        "fingerprint"
    )
    eligible_docs = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(fingerprint)
    )
    representatives = eligible_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative")
    )
    return join_null_safe(eligible_docs, representatives, ["fingerprint"])


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one document, each with its bucket's leader."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = materialize(id_ranges.filter("leader < last").drop("last"))
    return stored(entries.join(leaders, "bucket"), "buckets")


def _link_to_leaders(
    buckets: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def is_near_duplicate(pair: dict) -> bool:
        (signature, shingles), (other_signature, other_shingles) = _decode_sketch(
            pair["one"]
        ), _decode_sketch(pair["other"])
        return (
            minhash.could_link(signature == other_signature)
            and minhash.links(shingles, [other_shingles])[0]
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                bool(is_near_duplicate(pair.as_py()))
                for pair in batch.to_struct_array()
            ]
            yield pa.record_batch(
                {"one": batch["doc_id"], "other": batch["leader"]}
            ).filter(is_match)

    packed = sets.select("doc_id", F.struct("signature", "shingles"))
    pairs = buckets.filter("doc_id != leader").select("doc_id", "leader").distinct()
    sketch_pairs = pairs.join(packed.toDF("doc_id", "one"), "doc_id").join(
        packed.toDF("leader", "other"), "leader"
    )
    return map_batches(sketch_pairs, verify_pairs, LINK_SCHEMA)


def _link_within_buckets(
    buckets: DataFrame,
    roots: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    block_bytes: int,
) -> DataFrame:
    """Find edges between components that share a bucket. Skip leaders, which were already compared with all members."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {
                edge
                for tile in batch.to_struct_array()
                for edge in _find_tile_links(minhash, **tile.as_py())
            }
            endpoints = np.array(sorted(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    non_leaders = (
        buckets.filter("doc_id != leader")
        .join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .select(
            "bucket",
            "band",
            "doc_id",
            F.coalesce("root", "doc_id").alias("root"),
            "n_shingles",
        )
        .withColumn(
            "bytes", 8 * F.col("n_shingles") + 4 * minhash.bands * minhash.band_rows
        )
    )
    member = F.struct("root", "signature", "shingles")
    tiles = (
        _assign_tiles(materialize(non_leaders), block_bytes)
        .join(sets, "doc_id")
        .groupBy("bucket", "band", "low", "high")
        .agg(
            F.collect_list(F.when(F.col("block") == F.col("low"), member)).alias(
                "first"
            ),
            F.collect_list(F.when(F.col("block") != F.col("low"), member)).alias(
                "second"
            ),
        )
    )
    return map_batches(
        tiles.selectExpr("band", "low = high AS alone", "first", "second"),
        compare_tiles,
        LINK_SCHEMA,
    )


def _assign_tiles(non_leaders: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each member to the tiles (``low``, ``high``) that pair its ``block`` with another block or itself.

    The blocks of a bucket's largest component get negative ids and are never compared with each other.
    """
    size = F.col("bytes")
    components = non_leaders.groupBy("bucket", "root").agg(F.sum(size).alias("bytes"))
    layouts = components.groupBy("bucket").agg(
        F.max(F.struct(size, "root"))["root"].alias("largest"),
        F.ceil(F.max(size) / block_bytes).alias("n_settled"),
        F.ceil((F.sum(size) - F.max(size)) / block_bytes).alias("n_open"),
    )
    block_expr = "if(root = largest, -1 - pmod(xxhash64(doc_id), n_settled), pmod(xxhash64(doc_id), n_open))"
    return (
        join_null_safe(non_leaders, layouts.filter("n_open > 0"), ["bucket"])
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.expr("explode(sequence(if(block < 0, 0, -n_settled), n_open - 1))"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _find_tile_links(
    minhash: MinHash, band: int, alone: bool, first: list, second: list
) -> Iterator[tuple[int, int]]:
    """Yield edges between two blocks, or within one. A pair sharing several buckets is verified only in the first."""
    members = first + second
    signatures, sets = zip(*map(_decode_sketch, members), strict=True)
    signatures = np.stack(signatures)
    roots = np.array([member["root"] for member in members])
    for row in range(len(first)):
        start = row + 1 if alone else len(first)
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        matches = signatures[candidates] == signatures[row]
        passes_prefilter = minhash.could_link(matches)
        candidates = candidates[passes_prefilter][
            minhash.first_common_band(matches[passes_prefilter]) == band
        ]
        if len(candidates):
            for root in np.unique(
                roots[
                    candidates[
                        minhash.links(sets[row], [sets[index] for index in candidates])
                    ]
                ]
            ):
                yield roots[row], root
                roots[roots == root] = roots[row]


def _decode_sketch(member: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(member["signature"], np.uint32), np.frombuffer(
        member["shingles"], np.uint64
    )
