"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Each distinct shingle set is indexed by every (coordinate, value) pair in its signature. Sets that match in enough
coordinates must collide several times among their rarest postings (the prefix), so the distributed join only uses
prefixes. Each task then counts collisions by merging short posting lists and skipping long ones (Li, Lu and Lu,
ICDE 2008), and verifies the pairs that meet the match threshold against their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    first,
    least,
    monotonically_increasing_id,
    size,
    when,
)

from meterbook.llm.arrays import (
    mark_group_starts,
    iter_chunks,
    hash_ngrams,
    list_array,
    hash_multipliers,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    offsets_to_row_ids,
    hash_words,
)
from meterbook.llm.families import (
    CENTRALITY_EXPR,
    STAR_EDGE_SCHEMA,
    NUM_TIERS,
    choose_anchors,
    compare_in_tiles,
    build_core_edges,
    grow_cores,
    find_star_components,
    filter_shared_postings,
)
from meterbook.llm.frames import (
    broadcast_if_small,
    document_key,
    materialize,
    settled,
    unique_column_name,
    text_column,
    exclude_documents,
)
from meterbook.operators.keyed import skew_join

TILE_SHINGLES = 400_000
# Required prefix collisions per candidate pair. A higher value lengthens prefixes but filters out chance collisions.
PREFIX_COLLISIONS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and recall settings for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair at exactly ``percent`` matches in too few ``coordinates``.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6

    def min_matches(self) -> int:
        """Return the required number of matching coordinates, from the lower tail of the binomial distribution."""
        p, n = self.percent / 100, self.coordinates
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        threshold = sum(probability <= self.miss_rate for probability in cdf)
        if not threshold:
            raise ValueError(
                f"{n} coordinates are too few to find pairs at {self.percent}% so surely"
            )
        return threshold

    def reached(self, overlap, left_size, right_size):
        """Return whether two sets with the given sizes and overlap meet the Jaccard similarity threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.percent * (left_size + right_size - overlap)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the row offsets."""
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingles, offsets = hash_ngrams(
        word_hashes, lengths_to_offsets(word_counts + padding), width
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = mark_group_starts(shingles)
    distinct_mask[offsets[:-1][word_counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, coordinates: int
) -> np.ndarray:
    """Return a matrix with one MinHash signature row per non-empty shingle set."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    multipliers = hash_multipliers(coordinates)[:, None]
    step = max(1, 100_000 // max(len(shingles), 1))
    min_hashes = [
        np.minimum.reduceat(multipliers[i : i + step] * shingles, starts, 1)
        for i in range(0, coordinates, step)
    ]
    return np.ascontiguousarray(np.concatenate(min_hashes).T).view(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and kept for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms a single
    shingle. A null or blank text has no shingles and matches nothing.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's
    own id. It is null only if the component has no non-null id. Each row is evaluated on its own text, so duplicate
    rows get identical results. Texts are never truncated, and empty input produces an empty result.
    """
    return _cluster_documents(docs, similarity, tile_shingles).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id, with all columns."""
    clusters_df = _cluster_documents(docs, similarity, TILE_SHINGLES)
    duplicate_keys_df = materialize(
        clusters_df.where("doc = keeper")
        .groupBy("doc")
        .count()
        .where("count > 1")
        .select("doc")
    )
    unique_df = exclude_documents(
        docs, clusters_df.where("doc <> keeper").select("doc").union(duplicate_keys_df)
    )
    if duplicate_keys_df.isEmpty():
        return unique_df
    key_col = unique_column_name(docs, "doc")
    duplicates_df = docs.withColumn(key_col, document_key()).join(
        broadcast_if_small(duplicate_keys_df.toDF(key_col)), key_col, "left_semi"
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([key_col]).drop(key_col))


@settled
def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's doc, n_shingles and ``keeper``, the canonical (smallest) doc key in its component."""
    texts_df = docs.select(document_key().alias("doc"), text_column())
    sketches_df = materialize(
        _compute_sketches(texts_df, similarity).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    sets_df = (
        sketches_df.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            expr("min(struct(doc.doc_id IS NULL AS nameless, doc)) AS first"),
            first("signature").alias("signature"),
        )
    )
    prefixes_df = materialize(
        _select_prefix_postings(sets_df, similarity.min_matches())
    )
    sets_df = materialize(sets_df.drop("signature"))
    edges_df = _find_edges(
        _build_members(texts_df, sets_df, prefixes_df, similarity),
        similarity,
        tile_shingles,
    )

    components_df = materialize(
        find_star_components(edges_df).join(sets_df.select("node", "first"), "node")
    )
    min_docs_df = components_df.groupBy("component").agg(
        F.min("first").alias("earliest")
    )
    components_df = skew_join(
        components_df.drop("first"), min_docs_df, ["component"], "inner"
    )
    canonical_df = sets_df.join(components_df, "node", "left").selectExpr(
        "fingerprint", "nvl(earliest, first).doc AS keeper"
    )
    return sketches_df.join(canonical_df, "fingerprint", "left").selectExpr(
        "doc", "n_shingles", "nvl(keeper, doc) AS keeper"
    )


def _compute_sketches(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, fingerprint (identical for equal shingle sets) and MinHash signature."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            shingles, offsets = build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            sizes = np.diff(offsets)
            signatures = compute_signatures(shingles, offsets, similarity.coordinates)
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "signature": list_array(
                        signatures.ravel(),
                        lengths_to_offsets(sizes > 0) * similarity.coordinates,
                    ),
                }
            )

    key_type = texts_df.schema["doc"].dataType.simpleString()
    return texts_df.mapInArrow(
        sketch_batches,
        f"doc {key_type}, n_shingles long, fingerprint binary, signature array<long>",
    )


def _select_prefix_postings(sets_df: DataFrame, min_matches: int) -> DataFrame:
    """Select each set's rarest shared postings, dropping sets that share too few coordinates to have a match."""
    postings_df = sets_df.selectExpr(
        "node", "posexplode(signature) AS (coordinate, value)"
    )
    shared_df = filter_shared_postings(
        postings_df.selectExpr("node", "xxhash64(coordinate, value) AS key")
    )
    suffix_length = max(min_matches - PREFIX_COLLISIONS, 0)
    return (
        shared_df.groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(holders, key))).key AS keys"),
            expr(CENTRALITY_EXPR),
        )
        .where(size("keys") >= min_matches)
        .withColumn("keys", F.slice("keys", 1, size("keys") - suffix_length))
    )


def _build_members(
    texts_df: DataFrame,
    sets_df: DataFrame,
    prefixes_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Attach one text to each indexed set and flag it as ``core`` if it is a near duplicate of its anchor's text."""

    @arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        results = []
        for rows in iter_chunks(texts):
            shingled_columns = [
                build_shingle_sets(column[rows], similarity.shingle_words)
                for column in (texts, anchor_texts)
            ]
            for left, right in zip(
                *[
                    np.split(shingles, offsets[1:-1])
                    for shingles, offsets in shingled_columns
                ]
            ):
                results.append(
                    similarity.reached(
                        _intersection_size(left, right), len(left), len(right)
                    )
                )
        return pa.array(results, pa.bool_())

    anchors_df = (
        choose_anchors(prefixes_df)
        .join(sets_df, "node")
        .selectExpr("first.doc", "node", "anchor", "n_shingles")
    )
    candidates_df = materialize(
        texts_df.join(broadcast_if_small(materialize(anchors_df)), "doc")
        .drop("doc")
        .dropDuplicates(["node"])
    )
    anchor_texts_df = candidates_df.selectExpr(
        "node AS anchor", "text AS anchor_text", "n_shingles AS anchor_shingles"
    )
    size_cols = col("n_shingles"), col("anchor_shingles")
    is_core = is_near_duplicate(
        "text",
        when(similarity.reached(least(*size_cols), *size_cols), col("anchor_text")),
    )
    weight = col("n_shingles") + similarity.coordinates
    members = candidates_df.join(prefixes_df, "node").join(anchor_texts_df, "anchor")
    members = members.withColumns({"core": is_core, "weight": weight})
    return materialize(
        members.select("node", "keys", "anchor", "core", "n_shingles", "weight", "text")
    )


def _assign_tiers(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each member a ``tier`` based on its private shingles, and drop members that cannot match any other.

    Private shingles occur in only one member, so they increase every union but no intersection. At a 75% threshold,
    a pair's budget for them is a third of its intersection size, and a member uses more than ``tier / NUM_TIERS`` of
    that budget. This avoids comparing pages that share only boilerplate, regardless of how many there are.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            shingles, offsets = build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"].take(offsets_to_row_ids(offsets)),
                    "shingle": shingles.view(np.int64),
                }
            )

    shingles_df = members.select("node", "text").mapInArrow(
        explode_shingles, "node long, shingle long"
    )
    frequencies_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    private_counts_df = materialize(
        frequencies_df.where("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    budget_sql = f"greatest((n_shingles - private) * {100 - similarity.percent}, 1)"
    tier = expr(
        f"nvl(({NUM_TIERS * similarity.percent} * private - 1) DIV {budget_sql}, 0)"
    )
    tiered_df = members.join(private_counts_df, "node", "left").withColumn("tier", tier)
    return tiered_df.where(col("tier") < NUM_TIERS).drop("n_shingles", "private")


def _find_edges(
    members: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return star edges (node, hub) with the same connected components as the graph of all verified pairs."""
    min_matches = similarity.min_matches()

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, similarity, min_matches)

    expanded_df = grow_cores(
        _assign_tiers(members, similarity), tile_shingles, compare_tile
    )
    edges_df = compare_in_tiles(
        expanded_df,
        min(PREFIX_COLLISIONS, min_matches),
        tile_shingles,
        compare_tile,
        STAR_EDGE_SCHEMA,
    )
    return materialize(
        edges_df.union(
            build_core_edges(members).union(build_core_edges(expanded_df)).distinct()
        )
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def iter_signature_matches(
    probes: np.ndarray, indexed: np.ndarray, min_matches: int
) -> Iterator[np.ndarray]:
    """For each probe signature, yield the ``indexed`` row ids with at least ``min_matches`` matches, best first.

    A qualifying row cannot appear only in the ``min_matches - 1`` longest posting lists. Those lists are skipped
    during the merge and checked only for candidates found in the shorter lists.
    """
    num_rows, coordinates = indexed.shape
    order = np.argsort(indexed, axis=None)
    sorted_hashes = indexed.ravel()[order]
    row_ids = order // coordinates
    starts = np.searchsorted(sorted_hashes, probes, "left")
    lengths = np.searchsorted(sorted_hashes, probes, "right") - starts
    num_short_lists = coordinates - min_matches + 1
    for probe, list_starts, list_lengths, length_order in zip(
        probes, starts, lengths, np.argsort(lengths, axis=1)
    ):
        short_lists = length_order[:num_short_lists]
        long_lists = length_order[num_short_lists:]
        counts = np.bincount(
            row_ids[expand_ranges(list_starts[short_lists], list_lengths[short_lists])],
            minlength=num_rows,
        )
        candidates = np.flatnonzero(counts)
        match_counts = counts[candidates] + (indexed[candidates] == probe)[
            :, long_lists
        ].sum(axis=1)
        meets_threshold = match_counts >= min_matches
        yield candidates[meets_threshold][np.argsort(-match_counts[meets_threshold])]


def _tile_links(
    tile: pa.Table, similarity: SimilarityConfig, min_matches: int
) -> pa.Table:
    """Link a tile's probe (``visitor``) rows to similar indexed rows, skipping pairs that are already connected."""
    nodes, first_rows, node_indices = np.unique(
        tile["node"].to_numpy(), return_index=True, return_inverse=True
    )
    is_probe = tile["visitor"].to_numpy()
    probes = node_indices[is_probe]
    indexed = node_indices[~is_probe]
    shingles, offsets = build_shingle_sets(
        tile["text"].take(first_rows).combine_chunks(), similarity.shingle_words
    )
    shingle_sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    signatures = compute_signatures(shingles, offsets, similarity.coordinates)
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared_counts = row_sums(frequencies[shingle_ids] > 1, offsets)

    initial_hubs = np.where(
        tile["core"].to_numpy()[first_rows],
        tile["anchor"].to_numpy()[first_rows],
        nodes,
    )
    hubs = initial_hubs.copy()
    for probe, matches in zip(
        probes,
        iter_signature_matches(signatures[probes], signatures[indexed], min_matches),
    ):
        candidates = indexed[matches]
        max_overlap = np.minimum(shared_counts[candidates], shared_counts[probe])
        candidates = candidates[
            similarity.reached(max_overlap, sizes[candidates], sizes[probe])
            & (hubs[candidates] != hubs[probe])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.reached(
                _intersection_size(shingle_sets[probe], shingle_sets[candidate]),
                sizes[probe],
                sizes[candidate],
            ):
                hubs[hubs == hubs[probe]] = hubs[candidate]
                candidates = candidates[hubs[candidates] != hubs[candidate]]
    hub_changed = hubs != initial_hubs
    return pa.table({"node": initial_hubs[hub_changed], "hub": hubs[hub_changed]})
