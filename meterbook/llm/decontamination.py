"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Each text is tokenized into two variants: verbatim, and a template in which those words become typed placeholders
(slots). Token windows from both variants are hash-joined to the benchmark's windows. A template match counts only if
its slots are substituted consistently, as they are when a question is repeated with different parameters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    make_valid_utf8,
    size,
    xxhash64,
)

from meterbook.llm.arrays import (
    iter_chunks,
    split_by_byte_class,
    flatten_bytes,
    list_array,
    hash_multipliers,
    lengths_to_offsets,
    hash_byte_ranges,
    rolling_hashes,
    row_sums,
    offsets_to_row_ids,
    splitmix64,
)
from meterbook.llm.frames import (
    document_key,
    materialize,
    settled,
    text_column,
    with_bands,
    exclude_documents,
)
from meterbook.operators.keyed import anti_join, skew_join

# Token types. Every type except WORD is a template slot.
WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English number words, singular units, and pronouns that change when a name is substituted.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half twice thrice""".split()
UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
    ft yard mile acre hectare mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter liter litre
    cup pint quart gallon second minute hour day week month year mph kph degree celsius fahrenheit kelvin watt volt
    joule calorie kb mb gb tb cent dollar euro yen rupee peso usd eur percent""".split()
PRONOUNS = "he she him her his hers himself herself".split()
# Abbreviations whose full stop does not end a name, and words that are capitalised only at the start of a sentence.
TITLES = "mr mrs ms mx dr prof st".split()
SENTENCE_STARTERS = """a an the this that these those each every all some if when while after before then now so and but or as
    since because what which who whom whose where why how is are was were does do did has have had can could would
    should in on at by for from to with of it they we you there suppose assume given find let today yesterday""".split()

# Cap the Bloom filter of benchmark windows at 2 ** 22 64-bit words (32 MB).
MAX_FILTER_BITS = 22

_ITEM_VARIANT_KEY = ["item", "verbatim"]
_ITEM_POSITIONS_EXPR = "sequence(item_at, item_at + width - 1)"
_MOSTLY_FIXED_EXPR = "2 * size(fixed) >= width"
_LETTER, _DIGIT = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER if b > 127 or chr(b).isalpha() else _DIGIT * chr(b).isdigit()
    for b in range(256)
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for document-item overlap, measured in tokens: words, numbers and single CJK characters.

    Matches are built from windows of ``window`` tokens. They must cover ``min_coverage`` of the item, or
    ``verbatim_tokens`` of its tokens unchanged. An item shorter than a window must match in full. An item shorter than
    ``min_item_tokens`` may be a common phrase, so it is reported but only counts as a leak if the document is no
    longer than the item.

    Slots alone would match any sequence of numbers or names. A template match therefore needs half a window of fixed
    words, not necessarily adjacent, or must cover the whole item with a fixed word and at least one more token unchanged.
    """

    window: int = 8
    min_coverage: float = 0.5
    verbatim_tokens: int = 13
    min_item_tokens: int = 4


class Tokens(NamedTuple):
    """Lowercased token hashes, token types and row offsets for a batch of texts."""

    values: np.ndarray
    types: np.ndarray
    offsets: np.ndarray


def tokenize_with_types(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Tokenize texts into verbatim and template variants. Templates merge a multi-word name or number into one token.

    Any capitalised word may be a name, and consecutive ones form a single name. Consecutive number words form a single
    number, as do numbers joined by a hyphen, slash or colon.
    """
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    digit_seps = np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    digit_seps = digit_seps[
        np.isin(data[digit_seps], list(b".,"))
        & ~np.isin(digit_seps, offsets)
        & ~np.isin(digit_seps + 1, offsets)
    ]
    classes[digit_seps] = _DIGIT
    # Split at the UTF-8 lead bytes of kana and CJK ideographs, which are written without spaces.
    words = split_by_byte_class(
        data, classes, offsets, np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    )
    bounds = pa.py_buffer(lengths_to_offsets(words.ends - words.starts))
    token_bytes = pa.py_buffer(data[classes > 0])
    tokens = pa.LargeStringArray.from_buffers(
        len(words.starts), bounds, token_bytes
    ).dictionary_encode()

    vocab = pc.utf8_lower(tokens.dictionary)
    vocab_bytes, bounds = flatten_bytes(vocab)

    def is_in(word_list: Sequence[str]) -> np.ndarray:
        return pc.is_in(vocab, pa.array(word_list, vocab.type)).to_numpy(
            zero_copy_only=False
        )

    type_masks = {
        NUMBER: (vocab_bytes[bounds[:-1]] <= ord("9")) | is_in(NUMBER_WORDS),
        UNIT: is_in([*UNITS, *(f"{unit}s" for unit in UNITS)]),
        PRONOUN: is_in(PRONOUNS),
        WORD: is_in(SENTENCE_STARTERS),
        NAME: pc.match_substring_regex(
            tokens.dictionary, r"^\p{Lu}($|.*\p{Ll})"
        ).to_numpy(zero_copy_only=False),
    }
    types = np.select(list(type_masks.values()), list(type_masks), WORD).astype(np.int8)
    token_ids = tokens.indices.to_numpy()
    verbatim = Tokens(
        hash_byte_ranges(vocab_bytes, bounds[:-1], bounds[1:])[token_ids],
        types[token_ids],
        words.offsets,
    )

    candidates = 1 + np.flatnonzero(
        (verbatim.types[1:] == verbatim.types[:-1])
        & np.isin(verbatim.types[1:], [NUMBER, NAME])
    )
    candidates = candidates[~np.isin(candidates, words.offsets)]
    gap = words.starts[candidates] - words.ends[candidates - 1]
    sep = data[words.ends[candidates - 1]]
    after_title = (
        (gap <= 2) & (sep == ord(".")) & is_in(TITLES)[token_ids[candidates - 1]]
    )
    in_name = (gap == 1) & np.isin(sep, list(b" -'")) | after_title
    in_number = (gap == 1) & (
        np.isin(sep, list(b"-/:"))
        | (sep == ord(" ")) & is_in(NUMBER_WORDS)[token_ids[candidates]]
    )
    return verbatim, _merge_tokens(
        verbatim,
        candidates[np.where(verbatim.types[candidates] == NAME, in_name, in_number)],
    )


def _merge_tokens(tokens: Tokens, merge_indices: np.ndarray) -> Tokens:
    """Merge each token at ``merge_indices`` into the preceding token."""
    num_removed = np.arange(len(merge_indices))
    values = np.delete(tokens.values, merge_indices)
    targets = merge_indices - num_removed - 1
    part_numbers = (num_removed - np.searchsorted(targets, targets) + 1).astype(
        np.uint64
    )
    np.add.at(values, targets, splitmix64(tokens.values[merge_indices] + part_numbers))
    offsets = tokens.offsets - np.searchsorted(merge_indices, tokens.offsets)
    return Tokens(values, np.delete(tokens.types, merge_indices), offsets)


def _deduplicate_windows(
    starts: np.ndarray, keys: np.ndarray, tokens: Tokens, reach: int
) -> np.ndarray:
    """Deduplicate windows that are frequent within a text by their context of ``reach`` tokens on each side.

    No match is longer than ``reach``, so the first occurrence of each match keeps all its windows.
    """
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    _, window_ids, counts = np.unique(
        keys[starts] + rows.view(np.uint64), return_inverse=True, return_counts=True
    )
    has_full_context = (starts - reach >= tokens.offsets[rows]) & (
        starts + reach < tokens.offsets[rows + 1]
    )
    if not len(
        frequent := np.flatnonzero(has_full_context & (counts[window_ids] > reach))
    ):
        return starts
    context_hashes = rolling_hashes(tokens.values, 2 * reach + 1)[
        starts[frequent] - reach
    ] + rows[frequent].view(np.uint64)
    return np.delete(
        starts, np.delete(frequent, np.unique(context_hashes, return_index=True)[1])
    )


def _template_fingerprint() -> Column:
    """Hash a text's template and which of its slots are equal. Items with the same hash match the same documents."""

    @arrow_udf("long")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        values, types, offsets = tokenize_with_types(texts)[1]
        rows = offsets_to_row_ids(offsets)
        positions = (np.arange(len(rows)) - offsets[rows]).view(np.uint64)
        _, first_indices, value_ids = np.unique(
            values + rows.view(np.uint64), return_index=True, return_inverse=True
        )
        slot_hashes = hash_multipliers(PRONOUN + 1)[types] + positions[
            first_indices[value_ids]
        ] * (types != PRONOUN)
        token_hashes = splitmix64(
            splitmix64(np.where(types == WORD, values, slot_hashes)) + positions
        )
        return pa.array(row_sums(token_hashes.view(np.int64), offsets))

    return compute_fingerprint(make_valid_utf8("text"))


def _probe_bloom_filter(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    words = bloom[(keys >> 18).view(np.int64) & (len(bloom) - 1)]
    indices = np.flatnonzero(words)
    keys, words = keys[indices], words[indices]
    return indices[
        (words >> (keys & 63))
        & (words >> (keys >> 6 & 63))
        & (words >> (keys >> 12 & 63))
        & 1
        > 0
    ]


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter. If it saturates, the join removes the extra false positives."""
    num_words = 1 << min((16 * num_windows).bit_length(), MAX_FILTER_BITS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
    )
    words = windows.groupBy(
        expr(f"shiftright(key, 18) & {num_words - 1} AS place")
    ).agg(expr(f"bit_or({bitmask}) AS bits"))
    table = words.toArrow()
    bloom = np.zeros(num_words, np.int64)
    bloom[table["place"].to_numpy()] = table["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    bloom: Broadcast | None = None,
    reach: int = 0,
) -> DataFrame:
    """Extract verbatim and template windows from ``texts`` (origin, text), with their slot values and types.

    ``fixed`` holds the positions of a window's non-slot tokens. If ``bloom`` is given, it prefilters the windows.
    """
    placeholders = hash_multipliers(PRONOUN + 1)

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        verbatim_tokens, template_tokens = tokenize_with_types(chunk["text"])
        masked = np.where(
            template_tokens.types == WORD,
            ~template_tokens.values,
            placeholders[template_tokens.types],
        )
        for is_verbatim, width in product((True, False), widths):
            values, types, offsets = tokens = (
                verbatim_tokens if is_verbatim else template_tokens
            )
            keys = rolling_hashes(values if is_verbatim else masked, width)
            starts = (
                np.arange(len(keys))
                if bloom is None
                else _probe_bloom_filter(keys, bloom.value)
            )
            starts = (
                _deduplicate_windows(starts, keys, tokens, reach) if reach else starts
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            token_indices = starts[:, None] + np.arange(width)
            is_slot = (types[token_indices] != WORD) & (not is_verbatim)
            slot_indices = token_indices[is_slot]
            slot_counts = is_slot.sum(axis=1)
            columns = {
                "origin": chunk["origin"].take(rows),
                "key": keys[starts].view(np.int64),
                "verbatim": np.full(len(starts), is_verbatim),
                "width": np.full(len(starts), width),
                "at": starts - offsets[rows],
                "n_tokens": np.diff(offsets)[rows],
                "slots": list_array(
                    values[slot_indices].view(np.int64), lengths_to_offsets(slot_counts)
                ),
                "types": list_array(
                    types[slot_indices], lengths_to_offsets(slot_counts)
                ),
                "fixed": list_array(
                    (token_indices - offsets[rows, None])[~is_slot],
                    lengths_to_offsets(width - slot_counts),
                ),
            }
            yield pa.record_batch(columns).filter(starts + width <= offsets[rows + 1])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunks(batch["text"]):
                yield from process_chunk(batch[row_slice])

    schema = f"""origin {texts.schema["origin"].dataType.simpleString()}, key long, verbatim boolean, width long,
        at long, n_tokens long, slots array<long>, types array<tinyint>, fixed array<long>"""
    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


def _build_item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Build the windows of each distinct item, with the number of matched tokens ``needed`` for a leak per variant.

    Among items with the same template fingerprint (``form``), only the first keeps its template windows. It
    represents the whole group, whose size is ``alike``.
    """
    items = (
        benchmark.select("item_id", text_column())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = materialize(
        items.withColumns(
            {"text_hash": xxhash64("text"), "form": _template_fingerprint()}
        )
    )
    templates = items.groupBy("form").agg(
        count("*").alias("alike"), expr("min(struct(item_id, text_hash)) AS first")
    )
    origin = "struct(item_id, text_hash, form, alike, text_hash = first.text_hash AS is_first) AS origin"
    windows = _extract_windows(
        skew_join(items, templates, ["form"], "inner").selectExpr(origin, "text"),
        range(1, overlap.window + 1),
    )
    windows = windows.where("verbatim OR origin.is_first")
    renames = {
        "origin": "item",
        "at": "item_at",
        "n_tokens": "item_tokens",
        "slots": "item_slots",
    }
    min_tokens = f"least(ceil({overlap.min_coverage} * n_tokens), if(verbatim, {overlap.verbatim_tokens}, NULL))"
    windows = windows.selectExpr("*", f"int(greatest({min_tokens}, 1)) AS needed")
    windows = windows.where(
        f"if(width = n_tokens, size(fixed) > 0, width = {overlap.window})"
    )
    return materialize(windows.withColumnsRenamed(renames))


def _with_window_roles(item_windows: DataFrame) -> DataFrame:
    """Flag the seed windows for candidate generation (``telling``) and one representative item per key (``leading``).

    Every leak contains at least one seed window. As in prefix filtering, an item's most widely shared windows are
    excluded as long as they together cover too few tokens for a leak. Slot-only windows are also excluded, since they
    only extend a match found by another window. Among the items that share a seed window, the shortest is the
    representative because it reaches the coverage threshold first.
    """
    item_windows = skew_join(
        item_windows,
        item_windows.groupBy("key").agg(count_distinct("item").alias("sharers")),
        ["key"],
        "inner",
    )
    thresholds = (
        item_windows.withColumn("token", expr(f"explode({_ITEM_POSITIONS_EXPR})"))
        .groupBy(*_ITEM_VARIANT_KEY, "needed", "token")
        .agg(expr(f"max(if(size(fixed) > 0, sharers, {1 << 62})) AS sharers"))
        .groupBy(*_ITEM_VARIANT_KEY, "needed")
        .agg(
            expr(
                "get(sort_array(collect_list(sharers), false), needed - 1) AS most_sharers"
            )
        )
    )
    item_windows = item_windows.join(thresholds, [*_ITEM_VARIANT_KEY, "needed"])
    item_windows = materialize(
        item_windows.withColumn(
            "telling", expr("size(fixed) > 0 AND sharers <= nvl(most_sharers, 0)")
        )
    )
    representatives = (
        item_windows.where("telling")
        .groupBy("key")
        .agg(expr("min(struct(item_tokens, item)).item AS leader"))
    )
    item_windows = skew_join(item_windows, representatives, ["key"]).withColumn(
        "leading", expr("item <=> leader")
    )
    return materialize(item_windows.drop("sharers", "most_sharers", "leader"))


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, role_col: str
) -> DataFrame:
    """Return all matching windows for each document-item pair that shares a window flagged by ``role_col``."""
    join_keys = ["key", "verbatim", "types"]
    seed_hits = doc_windows.join(item_windows.where(col(role_col)), join_keys)
    candidate_pairs = seed_hits.select("doc", *_ITEM_VARIANT_KEY).distinct()
    other_hits = candidate_pairs.join(
        item_windows.where(~col(role_col)), _ITEM_VARIANT_KEY
    ).join(doc_windows, ["doc", *join_keys])
    return seed_hits.unionByName(other_hits).withColumn(
        "diagonal", expr("at - item_at")
    )


def _align_hits(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Assign each hit the diagonal ``band`` that identifies its occurrence.

    A window that is mostly slots, as in a list of numbers, also matches its shifted neighbours. Such a hit is kept
    only on a diagonal that has fixed words, and only on the one with the most hits among those it matched.
    """
    pair_keys = ["doc", *_ITEM_VARIANT_KEY]

    def filter_by_max_support(df: DataFrame, *partition_cols: str) -> DataFrame:
        df = df.withColumn(
            "most",
            F.max("support").over(Window.partitionBy(*pair_keys, *partition_cols)),
        )
        return df.where(f"{_MOSTLY_FIXED_EXPR} OR support = most")

    by_diagonal = Window.partitionBy(*pair_keys, "diagonal")
    diagonal_stats = {
        "support": count("*").over(by_diagonal),
        "anchored": F.max(size("fixed")).over(by_diagonal) > 0,
    }
    hits = filter_by_max_support(
        hits.repartition(*pair_keys).withColumns(diagonal_stats).where("anchored"), "at"
    )
    return filter_by_max_support(
        with_bands(hits, pair_keys, overlap.window // 2 - 1), "band", "item_at"
    )


def _verify_occurrences(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Aggregate hits by item occurrence, then check each occurrence's coverage and slot consistency."""
    substitutions = "transform(types, (type, i) -> struct(type AS type, item_slots[i] AS was, slots[i] AS now))"
    hits = hits.withColumn(
        "fills", expr(f"filter({substitutions}, fill -> fill.type <> {PRONOUN})")
    )
    occurrences = (
        _align_hits(hits, overlap)
        .groupBy("doc", *_ITEM_VARIANT_KEY, "band", "item_tokens", "needed", "n_tokens")
        .agg(
            F.min("at").alias("first_token"),
            expr("max(at + width) AS end_token"),
            expr(
                f"size(array_distinct(flatten(collect_set({_ITEM_POSITIONS_EXPR})))) AS matched"
            ),
            expr("array_distinct(flatten(collect_set(fills))) AS fills"),
            expr("size(array_distinct(flatten(collect_set(fixed)))) AS n_fixed"),
        )
        .withColumn("names", expr(f"filter(fills, fill -> fill.type = {NAME})"))
    )
    is_consistent = "size(array_distinct(fills.was)) = size(fills) AND size(array_distinct(names.now)) = size(names)"
    num_unchanged = "n_fixed + size(filter(fills, fill -> fill.was = fill.now))"
    is_full_match = (
        f"matched = item_tokens AND {num_unchanged} >= least(2, item_tokens / 2)"
    )
    is_specific = f"2 * n_fixed >= {overlap.window} OR {is_full_match}"
    is_match = f"{is_consistent} AND matched >= needed AND ({is_specific})"
    is_too_short = f"item_tokens < least({overlap.min_item_tokens}, n_tokens)"
    return occurrences.selectExpr(
        "doc",
        "item.item_id",
        "verbatim",
        "first_token",
        "end_token",
        "matched AS matched_tokens",
        "matched / item_tokens AS coverage",
        "size(filter(fills, fill -> fill.was <> fill.now)) AS changed_slots",
        f"{is_consistent} AS consistent",
        f"{is_match} AND NOT ({is_too_short}) AS leaked",
        f"{is_match} AND {is_too_short} AS too_short",
        "item.form",
        "if(verbatim, 1, item.alike) AS n_alike",
    )


def _build_join_inputs(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the Bloom-filtered document windows and the benchmark windows with their role flags."""
    item_windows = _with_window_roles(_build_item_windows(benchmark, overlap))
    num_windows, widths, max_item_tokens = item_windows.agg(
        count("*"), collect_set("width"), F.max("item_tokens")
    ).first()
    texts = docs.select(document_key().alias("origin"), text_column())
    bloom = _build_bloom_filter(item_windows, num_windows)
    doc_windows = _extract_windows(
        texts, widths, bloom, reach=2 * (max_item_tokens or 0)
    )
    doc_windows = materialize(
        doc_windows.selectExpr(
            "origin AS doc", "key", "verbatim", "at", "n_tokens", "slots", "types"
        )
    )
    bloom.unpersist()
    return doc_windows, item_windows


@settled
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per candidate occurrence of a benchmark item (item_id, text) in a document, for each variant.

    Each row has the ``doc`` key, item_id, whether the variant is ``verbatim``, first_token and end_token in the
    document, matched_tokens and their ``coverage`` of the item, and the number of changed_slots. Slots are
    ``consistent`` if each item value always has the same replacement and distinct names stay distinct. ``leaked`` is
    true if the match is consistent and meets the overlap thresholds. Case and punctuation are ignored. Null and empty
    texts match nothing. Duplicate rows count once, and items with identical text are deduplicated to the lowest id.

    A template match represents the ``n_alike`` items with the same fingerprint (``form``) and uses their lowest id.
    ``too_short`` marks a match that would be a leak except for the item's length. Texts are never truncated, but in
    repetitive text, occurrences that only repeat an earlier one are omitted. If either input is empty, so is the result.
    """
    return _verify_occurrences(
        _match_windows(*_build_join_inputs(docs, benchmark, overlap), "telling"),
        overlap,
    )


@settled
def _find_any_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return at least one leak per contaminated document. Documents that leak a ``leading`` item skip the full check."""
    doc_windows, item_windows = _build_join_inputs(docs, benchmark, overlap)
    leaks = _verify_occurrences(
        _match_windows(doc_windows, item_windows, "leading"), overlap
    ).where("leaked")
    if item_windows.where(col("telling") & ~col("leading")).isEmpty():
        return leaks
    leaks = materialize(leaks)
    remaining_matches = _verify_occurrences(
        _match_windows(anti_join(doc_windows, leaks, ["doc"]), item_windows, "telling"),
        overlap,
    )
    return leaks.unionByName(remaining_matches.where("leaked"))


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, contaminated, the n_items leaked, and the best match's ``coverage`` and item_id for each input row.

    Ties are broken by fewest changed slots, then lowest id. ``reparameterised`` is true if the best match has changed
    slots. Clean documents have coverage 0 and a null item_id. ``n_short_items`` counts items that appear verbatim but
    are too short to be a leak, so the caller can decide how to handle them.
    """
    leaks = (
        benchmark_matches(docs, benchmark, overlap)
        .where("leaked OR too_short AND verbatim")
        .groupBy("doc", "form", "item_id", "verbatim", "leaked", "n_alike")
        .agg(
            expr(
                "min(struct(-coverage AS rank, changed_slots, item_id)) FILTER (WHERE leaked) AS best"
            )
        )
        .groupBy("doc", "form")
        .agg(
            expr(
                "greatest(count_if(leaked AND verbatim), max(if(leaked, n_alike, 0))) AS n_items"
            ),
            expr("count_if(NOT leaked) AS n_short_items"),
            F.min("best").alias("best"),
        )
        .groupBy("doc")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_items", "n_short_items")],
            F.min("best").alias("best"),
        )
    )
    return skew_join(
        docs.select(document_key().alias("doc")), leaks, ["doc"]
    ).selectExpr(
        "doc.doc_id",
        "best IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(-best.rank, 0) AS coverage",
        "best.item_id",
        "nvl(best.changed_slots > 0, false) AS reparameterised",
        "nvl(n_short_items, 0) AS n_short_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all columns."""
    return exclude_documents(docs, _find_any_leaks(docs, benchmark, overlap))
