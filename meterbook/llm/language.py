"""Language identification using prediction by partial matching (PPM).

Each language has a static tree of byte contexts trained on labelled texts. A byte is encoded in the longest
context it was observed in, after an escape from each longer one (method C with full exclusion; Moffat, 1990).
The predicted language is the one that encodes the text in the fewest bits.

A byte n-gram is packed into one integer with a leading 1, so ``gram >> 8`` is the context of its last byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    row_number,
    when,
    xxhash64,
)

from meterbook.llm.arrays import (
    mark_group_starts,
    iter_chunks,
    uint64_windows,
    flatten_bytes,
    expand_ranges,
    row_sums,
)
from meterbook.llm.frames import materialize, text_column, with_struct_fields
from meterbook.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 2000
# Fixed penalty for the unknown-language hypothesis, which then encodes each byte in eight bits.
FOREIGN_BITS = 16
# Start-of-text padding byte. It never occurs in valid UTF-8.
_START_BYTE = 0xFF
_ROOT_CONTEXT = 1
_ROWS_PER_TASK = 250


def _ngram_suffix(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Return the last ``length`` bytes of each n-gram."""
    sentinel_bit = np.int64(1) << 8 * length
    return grams & (sentinel_bit - 1) | sentinel_bit


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes (without the leading 1), and the text offsets."""
    data, offsets = flatten_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _START_BYTE)
    in_bounds = np.ones(len(padded) + 1, bool)
    in_bounds[
        expand_ranges(
            offsets[1:] + order * np.arange(len(texts)), np.full(len(texts), order)
        )
    ] = False
    in_bounds[-1] = False
    return (uint64_windows(padded, ">") >> 8 * (7 - order))[in_bounds].view(
        np.int64
    ), offsets


@dataclass(frozen=True)
class ContextTree:
    """Static PPM tables for one language: sorted n-grams and contexts, and the bit cost of each n-gram and escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from n-gram counts. A context's escape count is its number of distinct bytes.

        Every byte observed in a context is also observed in its shorter context. The bytes that an escape excludes
        therefore depend only on the context it escapes from, so the exclusion gain is folded into the escape cost.
        """
        sort_order = np.argsort(grams)
        grams = grams[sort_order]
        counts = counts[sort_order]
        is_first = mark_group_starts(grams >> 8)
        context_starts = np.flatnonzero(is_first)
        context_ids = np.cumsum(is_first) - 1
        contexts = grams[context_starts] >> 8
        distinct_counts = np.bincount(context_ids)
        totals = np.add.reduceat(counts, context_starts) + distinct_counts

        context_lengths = np.searchsorted(
            1 << 8 * np.arange(2, MAX_ORDER + 2), grams, "right"
        )
        suffix_idx, _ = _search_sorted_keys(
            grams, _ngram_suffix(grams, context_lengths)
        )
        backoff_totals = np.where(
            contexts == _ROOT_CONTEXT,
            256,
            totals[context_ids[suffix_idx[context_starts]]],
        )
        excluded = np.where(
            contexts == _ROOT_CONTEXT,
            distinct_counts,
            np.add.reduceat(counts[suffix_idx], context_starts),
        )
        escape_bits = np.log2(totals / distinct_counts) + np.log2(
            np.maximum(backoff_totals - excluded, 1) / backoff_totals
        )
        return cls(grams, np.log2(totals[context_ids] / counts), contexts, escape_bits)

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the ``order`` preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(order + 1, 0, -1):
            suffixes = _ngram_suffix(grams[pending], length)
            indices, gram_found = _search_sorted_keys(self.grams, suffixes)
            bits[pending[gram_found]] += self.gram_bits[indices[gram_found]]
            pending = pending[~gram_found]
            indices, context_found = _search_sorted_keys(
                self.contexts, suffixes[~gram_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in iter_chunks(texts):
            grams, offsets = _extract_byte_ngrams(texts[chunk], self.order)
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            sort_order = np.argsort(unique_grams)
            unique_grams = unique_grams[sort_order]
            indices = np.argsort(sort_order)[indices]
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[chunk, lang_idx] = row_sums(
                    tree.code_lengths(unique_grams, self.order)[indices], offsets
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text. Null texts are undetermined."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            texts = texts.drop_null()
            bits = self.code_lengths(texts)
            labels[is_valid] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            candidate_bits = np.column_stack(
                [bits, FOREIGN_BITS + 8.0 * pc.binary_length(texts).to_numpy()]
            )
            odds = np.exp2(candidate_bits.min(axis=1, keepdims=True) - candidate_bits)
            scores[is_valid] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_df: DataFrame, order: int = 4, rows_per_language: int = 2000
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in a sample of full texts with a non-null ``lang``.

    At most ``rows_per_language`` rows are sampled per language, deterministically by a hash of id and text. This
    bounds the size of the model, which is sent to every task. Duplicate rows each count; empty texts are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    with scratch_scope():
        counts = materialize(
            _count_ngrams(
                sample_texts_by_language(labelled_df, rows_per_language), order
            )
        ).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["uses"].to_numpy()
        )
    return LanguageModel(order, trees)


def sample_texts_by_language(
    labelled_df: DataFrame, rows_per_language: int
) -> DataFrame:
    """Return a sample of texts stratified by ``lang``. Prefiltering at the scan leaves few extra rows to rank."""
    sample_key = (xxhash64("doc_id", text_column()) / 2.0**64 + 0.5).alias("draw")
    texts = labelled_df.select(
        col("lang").cast("string"), text_column(), sample_key
    ).where("lang IS NOT NULL AND text <> ''")
    lang_counts = materialize(texts.groupBy("lang").count())
    if (num_languages := lang_counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values, which cannot all be languages"
        )
    candidates = texts.join(broadcast(lang_counts), "lang").where(
        f"draw * count <= {1.2 * rows_per_language + 50}"
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    num_partitions = max(num_languages * rows_per_language // _ROWS_PER_TASK, 1)
    sample = ranked.where(col("rank") <= rows_per_language)
    return sample.repartition(
        num_partitions, "lang", expr(f"rank DIV {_ROWS_PER_TASK}")
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count each n-gram per language as ``uses``. Tasks count only the longest; shorter ones are rolled up from those."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunk_counts = [
                    pc.value_counts(_extract_byte_ngrams(lang_texts[chunk], order)[0])
                    for chunk in iter_chunks(lang_texts)
                ]
                table = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
                totals = table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                columns = {
                    "lang": pa.repeat(lang, len(totals)),
                    "gram": totals["values"],
                    "uses": totals["counts_sum"],
                }
                yield from pa.table(columns).to_batches()

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))

    max_order_counts = sum_counts(
        texts.select("lang", "text").mapInArrow(
            count_batches, "lang string, gram long, uses long"
        )
    )
    suffixes = [
        col("gram") % 256**length + 256**length for length in range(1, order + 2)
    ]
    return sum_counts(max_order_counts.withColumn("gram", explode(array(*suffixes))))


def has_letter() -> Column:
    """Return whether the text contains a Unicode letter, without which it has no identifiable language."""
    return text_column().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_trees = spark.sparkContext.broadcast(
        [(lang, vars(tree)) for lang, tree in model.trees.items()]
    )
    order = model.order

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(
            order,
            {lang: ContextTree(**tables) for lang, tables in broadcast_trees.value},
        ).predict(texts)

    return predict(when(has_letter(), text_column()))


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` based only on the text, preserving all rows and other columns.

    The score is the probability of the predicted language against the other languages and the unknown-language
    hypothesis. Ties go to the first language by name. A text that is null or has no letters gets 'und' with score 0,
    as does every text if the model is empty. Texts are never truncated. Duplicate rows get the same result, and
    empty input produces empty output.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, model), ["lang_pred", "score"]
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``with_languages`` score exceeds ``min_score``, preserving all columns."""
    return docs.where(_predict_language(docs.sparkSession, model)["score"] > min_score)
