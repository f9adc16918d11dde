"""Weighted mixing of data sources, using only built-in DataFrame functions.

Each source's documents are put in a seeded random order, repeated for as many epochs as its target requires and
split into blocks of words. A splitting tree divides each source's exact block count into per-shard quotas. Each
shard then takes its quota from a disjoint range of the source's permuted blocks and shuffles the result locally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from meterbook.llm.frames import (
    WHITE_SPACE,
    document_key,
    materialize,
    unique_column_name,
    text_column,
)
from meterbook.llm.shard_quotas import split_quotas
from meterbook.operators.keyed import skew_join
from meterbook.operators.ordered import add_running_aggregates

# Limited because the source table is ranked in one task and broadcast, and each tree node holds a count per source.
MAX_SOURCES = 200_000
# A prime larger than any block count, so that modular multiplication by it permutes the block indices.
_STRIDE = 1_000_000_000_000_000_003


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. Sizes are measured in words, delimited by ASCII whitespace.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. A sequence of weights is assigned
    round-robin to the sources in code point order, nulls last. The total budget is ``budget`` times the corpus size.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight. The
    shard count is chosen so that each shard holds at most ``shard_blocks`` blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 2048
    min_shards: int = 16
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0:
            raise ValueError(
                "A recipe needs weights and a budget, none of them negative"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks, self.min_shards)
            < 1
        ):
            raise ValueError("Epochs, block and shard sizes must be at least 1")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    ``sizes`` holds each input row's key and size. ``targets`` holds each source's source_size and target. ``draws``
    has one row per sampled document and epoch: key, size, epoch, ``taken`` (word count), shard and position in it.
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def summary(self) -> DataFrame:
        """Return doc_id, size, source_size, target, words ``taken`` and assigned ``shards`` for each input row."""
        usage_df = self.draws.groupBy("key").agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return _with_targets(
            skew_join(self.sizes, usage_df, ["key"]), self.targets
        ).selectExpr(
            "key.doc.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "nvl(shards, array()) AS shards",
        )


def _source_document_key():
    return struct(
        col("source").cast("string").alias("source"), document_key().alias("doc")
    )


def _with_targets(df: DataFrame, targets_df: DataFrame) -> DataFrame:
    return df.join(broadcast(targets_df), expr("key.source <=> source"))


def compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add source_number and a ``target`` word count to ``sources_df`` (source, source_size).

    Repeatedly redistributing the excess converges to a single rate per unit of weight (water-filling). Sources reach
    their caps in order of cap-to-weight ratio, and the rate is the maximum obtained by capping any prefix of that order.
    """
    numbered_df = sources_df.selectExpr(
        "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_number"
    )
    if isinstance(config.weights, Mapping):
        source_weights = {
            source: float(weight)
            for source, weight in config.weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(source_weights)).cast("array<string>"),
            lit(list(source_weights.values())),
        )
        fallback_weight = when(
            isnull("source"), float(config.weights.get(None, 0))
        ).otherwise(0.0)
        weight = coalesce(try_element_at(weight_map, "source"), fallback_weight)
    else:
        weight = lit(list(map(float, config.weights)))[
            col("source_number") % len(config.weights)
        ]
    window_sql = "ORDER BY try_divide(most, weight), source_number ROWS BETWEEN"
    rate_sql = f"""try_divide(
        {float(config.budget)}D * sum(source_size) OVER ()
            - nvl(sum(most) OVER ({window_sql} UNBOUNDED PRECEDING AND 1 PRECEDING), 0),
        sum(weight) OVER ({window_sql} CURRENT ROW AND UNBOUNDED FOLLOWING))"""
    return (
        numbered_df.withColumn("weight", weight)
        .withColumn(
            "most", expr(f"if(weight > 0, {config.max_epochs} * source_size, 0)")
        )
        .withColumn("rate", expr(rate_sql))
        .selectExpr(
            *numbered_df.columns,
            "least(double(most), weight * max(rate) OVER ()) AS target",
        )
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how to sample and shard ``docs`` (doc_id, text, source), deterministically across runs and partitionings.

    Each source contributes exactly its rounded target. Documents are assigned whole to the block in which they start;
    only the last document sampled from a source may be truncated. A null source is treated as a separate source.
    A null or blank text has size 0 and is never sampled. Rows with the same id, text and source count as one document,
    and each reports that document's statistics in the summary. Texts are counted in full regardless of length, and
    empty input produces an empty plan.
    """
    word_count = regexp_count(text_column(), lit(f"[^{WHITE_SPACE}]+"))
    sizes_df = materialize(
        docs.select(
            _source_document_key().alias("key"),
            coalesce(word_count, lit(0)).cast("long").alias("size"),
        )
    )
    unique_docs_df = sizes_df.distinct()
    sources_df = materialize(
        unique_docs_df.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    )
    if (num_sources := sources_df.count()) > MAX_SOURCES:
        raise ValueError(
            f"{num_sources} sources are too many to weigh one by one; group them into at most {MAX_SOURCES}"
        )
    targets_df = compute_source_targets(sources_df, config).selectExpr(
        "*", "bigint(round(target)) AS words"
    )
    targets_df = materialize(
        targets_df.withColumn("blocks", ceil(col("words") / config.block_words))
    )
    num_blocks = targets_df.agg(F.sum("blocks")).first()[0] or 0
    num_shards = max(config.min_shards, -(-num_blocks // config.shard_blocks))
    num_partitions = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    slots_df = (
        materialize(split_quotas(targets_df, num_sources, num_shards, config.seed))
        .repartition(num_partitions)
        .selectExpr(
            "shard",
            "source_number",
            "explode(sequence(first_rank, first_rank + blocks - 1)) AS rank",
        )
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64("epoch", "key", lit(config.seed)), "key", "epoch"
    )
    # Force a sort-merge join: slots_df has a row per block, but Spark would size it by the few quota rows and broadcast it.
    draws_df = _expand_epochs(unique_docs_df, targets_df, config).join(
        slots_df.hint("merge"), ["source_number", "rank"]
    )
    draws_df = draws_df.withColumn(
        "position", row_number().over(shuffle_window) - 1
    ).drop("source_number", "rank")
    return MixPlan(sizes_df, targets_df, draws_df)


def _expand_epochs(
    unique_docs_df: DataFrame, targets_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per sampled document and epoch, with the ``rank`` of its block in the source's permutation."""
    order_by = [xxhash64("key", lit(config.seed)), "key"]
    offsets_df = add_running_aggregates(
        _with_targets(unique_docs_df.where("size > 0"), targets_df),
        ["source_number"],
        order_by,
        {"end": (F.sum, col("size"))},
    )
    block_index_sql = f"cast(start DIV {config.block_words} AS decimal(18))"
    return (
        offsets_df.where("end - size < words")
        .selectExpr(
            "*",
            "explode(sequence(0, (words - 1 - (end - size)) DIV source_size)) AS epoch",
        )
        .selectExpr("*", "epoch * source_size + end - size AS start")
        .selectExpr(
            "key",
            "size",
            "epoch",
            "least(size, words - start) AS taken",
            "source_number",
            f"bigint(pmod({block_index_sql} * {_STRIDE}BD + xxhash64(source_number, {config.seed}L), blocks)) AS rank",
        )
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply ``plan_mix``, returning one row per sampled document and epoch, sorted by position within each shard.

    Keeps all input columns and adds ``shard``, ``position``, ``epoch`` and ``taken``, each with a trailing underscore
    if ``docs`` already has a column of that name. A truncated text ends after its last sampled word.
    """
    key_col = unique_column_name(docs, "key")
    draw_col = unique_column_name(docs, "draw")
    draws_df = plan_mix(docs, config).draws
    draws_df = materialize(
        draws_df.select(
            col("key").alias(key_col),
            struct(*draws_df.drop("key").columns).alias(draw_col),
        )
    )
    draw, text = col(draw_col), text_column()
    output_cols = {
        field: unique_column_name(docs, field)
        for field in ("shard", "position", "epoch", "taken")
    }
    words = split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    truncated_text = when(
        draw.taken < draw["size"], array_join(F.slice(words, 1, draw.taken), "")
    ).otherwise(text)
    return (
        docs.withColumn(key_col, _source_document_key())
        .dropDuplicates([key_col])
        .join(draws_df, key_col)
        .withColumns(
            {"text": truncated_text}
            | {column: draw[field] for field, column in output_cols.items()}
        )
        .drop(key_col, draw_col)
        .repartition(output_cols["shard"])
        .sortWithinPartitions(output_cols["shard"], output_cols["position"])
    )
