"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch per document in one pass, and deduplicate documents with identical shingle sets.
2. Assign documents to the same LSH bucket when they agree on a band of registers.
3. Pair every bucket member with a single hub, so the number of pairs is linear rather than quadratic. Prune pairs
   with a likelihood estimate from the sketches, then verify the rest against their full shingle sets.
4. Most buckets now form one connected component. For the others, an exact prefix filter finds any matches that do not
   involve the hub. It never pairs documents that are already connected.

No step collects a bucket into a single task or drops any members, regardless of bucket size.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    split_text_batches,
)
from clickflow.llm.dataflow import (
    find_connected_components,
    deduplicate_by_id,
    or_empty,
    ensure_parallelism,
    stored,
    filter_by_ids,
)
from clickflow.llm.set_sketch import (
    NUM_REGISTERS,
    choose_lsh_bands,
    estimate_jaccard,
    build_shingle_sets,
    build_sketches,
)
from clickflow.operators.joins import look_up, salted_join

# The LSH false negative rate for a pair exactly at the threshold, and the likelihood ratio below which one is pruned.
_LSH_MISS_PROBABILITY = 1e-5
_PRUNING_LIKELIHOOD_RATIO = 1e-7


def find_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per document: doc_id, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``kept`` (whether that is its own id). Every match is verified on the full sets using integer arithmetic. A pair
    exactly at the threshold is missed with probability below 1e-5, and more similar pairs far less often.

    Words are split on ASCII whitespace, with A to Z lowercased. Texts are never truncated. A text shorter than a
    shingle yields one shingle; a null text or one without words yields none and never matches. Rows with a null id are
    dropped, and duplicate ids keep the greatest row. Empty input produces empty output. Other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    documents = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), or_empty("text")), "doc_id"
    )
    sketches = stored(sketch_documents(documents, words))

    digests = sketches.filter(F.col("n_shingles") > 0).select("doc_id", "digest")
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    exact_duplicates = look_up(
        digests, stored(digest_groups.filter(F.col("copies") > 1)), ["digest"], "doc_id"
    )
    exact_duplicates = stored(
        exact_duplicates.filter(F.col("doc_id") != F.col("original")).select(
            "doc_id", "original"
        )
    )

    unique_sketches = filter_by_ids(
        sketches.filter(F.col("n_shingles") > 0),
        exact_duplicates.select("doc_id"),
        "left_anti",
    )
    members = stored(_get_lsh_bucket_members(unique_sketches, threshold))
    candidate_ids = stored(members.select("doc_id").distinct())
    shingle_sets = stored(
        _shingle_documents(filter_by_ids(documents, candidate_ids), words)
    )
    candidate_sketches = stored(filter_by_ids(sketches.drop("digest"), candidate_ids))

    hubs = members.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("centrality"), "doc_id")).alias("other")
    )
    hub_pairs = look_up(members, stored(hubs), ["bucket"], "doc_id").filter(
        F.col("doc_id") != F.col("other")
    )
    components = find_connected_components(
        stored(
            _verify_candidate_pairs(
                hub_pairs, candidate_sketches, shingle_sets, min_jaccard
            )
        )
    )
    unresolved = stored(_find_unresolved_members(hub_pairs, components))
    if not unresolved.isEmpty():
        extra_edges = stored(
            _verify_candidate_pairs(
                _find_prefix_filter_pairs(unresolved, shingle_sets, min_jaccard),
                candidate_sketches,
                shingle_sets,
                min_jaccard,
            )
        )
        components = find_connected_components(components.union(extra_edges))

    components = find_connected_components(components.union(exact_duplicates)).toDF(
        "doc_id", "root"
    )
    labeled = look_up(
        sketches.select("doc_id", "n_shingles"),
        components,
        ["doc_id"],
        "doc_id",
        "left",
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return labeled.select(
        "doc_id", "n_shingles", component_id, F.col("root").isNull().alias("kept")
    )


def sketch_documents(documents: DataFrame, words: int) -> DataFrame:
    """Return doc_id, ``n_shingles``, a 128-bit ``digest`` of the full shingle set, and its SetSketch ``registers``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], words)
            digests = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            registers = to_binary_array(
                build_sketches(shingles, offsets),
                np.arange(len(offsets)) * NUM_REGISTERS,
            )
            columns = {
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "registers": registers,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = ensure_parallelism(
        documents.select(F.col("doc_id").cast("long"), or_empty("text"))
    )
    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, registers binary"
    )


def _shingle_documents(documents: DataFrame, words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], words)
            shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    return documents.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _get_lsh_bucket_members(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the members of all non-singleton buckets. ``centrality`` is the total size of a member's buckets."""
    num_bands, band_width = choose_lsh_bands(threshold, _LSH_MISS_PROBABILITY)
    bucket_keys = (
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_width + 1, band_width)
        )
        for band in range(num_bands)
    )
    members = sketches.select(
        "doc_id", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes = stored(members.groupBy("bucket").count().filter(F.col("count") > 1))
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    return salted_join(
        members, bucket_sizes, ["bucket"], "doc_id", demand="count"
    ).select("bucket", "doc_id", centrality)


def _verify_candidate_pairs(
    pairs: DataFrame,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return the ``pairs`` (doc_id, other) that meet the threshold, pruning by sketch before shuffling full sets."""

    def prune_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = (
                get_bytes_and_offsets(batch[name])[0].reshape(-1, NUM_REGISTERS)
                for name in ("registers", "other_registers")
            )
            sizes = (batch[name].to_numpy() for name in ("n_shingles", "other_size"))
            _, log_likelihood_gap = estimate_jaccard(
                *registers, *sizes, float(min_jaccard)
            )
            yield batch.select(["doc_id", "other"]).filter(
                log_likelihood_gap <= -math.log(_PRUNING_LIKELIHOOD_RATIO)
            )

    pairs = stored(pairs.select("doc_id", "other").distinct())
    pairs = look_up(
        pairs,
        sketches.toDF("other", "other_size", "other_registers"),
        ["other"],
        "doc_id",
    )
    pairs = stored(
        look_up(pairs, sketches, ["doc_id"], "other").mapInArrow(
            prune_pairs, "doc_id long, other long"
        )
    )
    pairs = salted_join(pairs, shingle_sets, ["doc_id"], "other")
    pairs = salted_join(
        pairs, shingle_sets.toDF("other", "other_shingles"), ["other"], "doc_id"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    max_size = _max_matching_set_size(overlap, F.size("shingles"), min_jaccard)
    return pairs.filter(F.size("other_shingles") <= max_size).select("doc_id", "other")


def _max_matching_set_size(
    overlap: Column, size: Column, min_jaccard: Fraction
) -> Column:
    """Return the largest size at which a set matches one of ``size`` elements, given ``overlap`` elements in common."""
    scaled = overlap.cast("long") * (min_jaccard.numerator + min_jaccard.denominator)
    return F.call_function("div", scaled, F.lit(min_jaccard.numerator)) - size


def _find_unresolved_members(hub_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return doc_id and ``component`` of non-hub members, for buckets where they still span multiple components."""
    labeled = look_up(
        hub_pairs.select("bucket", "doc_id"),
        components.toDF("doc_id", "root"),
        ["doc_id"],
        "bucket",
        "left",
    )
    labeled = labeled.withColumn("component", F.coalesce("root", "doc_id"))
    unresolved_buckets = (
        labeled.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    return (
        look_up(labeled, stored(unresolved_buckets), ["bucket"], "doc_id")
        .select("doc_id", "component")
        .distinct()
    )


def _find_prefix_filter_pairs(
    unresolved: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return candidate pairs that cover every match between different components (Xiao et al., "PPJoin", 2008).

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the suffix starting at their
    first common shingle. This caps the size of a matching set at the document's ``reach`` for that shingle, which rules
    out any match beyond a short prefix.
    """
    shingle_sets = look_up(shingle_sets, unresolved, ["doc_id"], "doc_id").withColumn(
        "size", F.size("shingles")
    )
    postings = shingle_sets.select(
        "doc_id", "component", "size", F.explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    shared_shingles = stored(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("uses"), spans_components)
        .filter("spans")
        .drop("spans")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("uses"), "shingle")
    )
    size = F.col("size").cast("long")
    max_match_size = F.col("reach")
    prefixes = salted_join(
        postings, shared_shingles, ["shingle"], "doc_id", demand="uses"
    )
    prefixes = prefixes.withColumn(
        "reach", _max_matching_set_size(suffix_length, size, min_jaccard)
    ).drop("uses")
    prefixes = stored(
        prefixes.filter(
            max_match_size * min_jaccard.denominator >= size * min_jaccard.numerator
        )
    )

    # A shingle's "home" is the component of its document with the loosest size bound. Every candidate pair has at
    # least one document outside that component.
    def filter_by_size_bounds(
        reference_df: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        bounds = reference_df.groupBy("shingle").agg(
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
            *extra_aggs,
        )
        with_bounds = look_up(prefixes, stored(bounds), ["shingle"], "doc_id")
        return with_bounds.filter(
            (max_match_size >= F.col("smallest")) & (size <= F.col("farthest"))
        )

    home_component = F.max_by(
        "component", F.struct(max_match_size - size, "doc_id")
    ).alias("home")
    probes = stored(
        filter_by_size_bounds(prefixes, home_component).filter(
            F.col("component") != F.col("home")
        )
    )
    probe_structs = probes.select(
        "shingle", F.struct("doc_id", "component", "size", "reach").alias("visitor")
    )
    pairs = salted_join(
        filter_by_size_bounds(probes), probe_structs, ["shingle"], "doc_id"
    )
    sizes_compatible = (size <= F.col("visitor.reach")) & (
        F.col("visitor.size") <= max_match_size
    )
    pairs = pairs.filter(
        sizes_compatible & (F.col("component") != F.col("visitor.component"))
    )
    id_cols = ("doc_id", "visitor.doc_id")
    return pairs.select(
        F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other")
    )
