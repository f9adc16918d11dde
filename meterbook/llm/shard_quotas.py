"""Allocate exact block quotas to shards with a multivariate hypergeometric splitting tree, using only SQL functions.

If all blocks were shuffled together, the per-source counts in the first half would follow a multivariate
hypergeometric distribution. Sampling those counts, then recursing into each half, gives every shard the same mixture
as a global shuffle without moving any blocks (Sanders et al., "Efficient parallel random sampling", 2018).

Each tree node is a row. Its ``counts`` and ``before`` (blocks in earlier shards) are cumulative sums over the sources.
"""

from pyspark.sql import DataFrame

from meterbook.llm.frames import materialize

# Number of tree levels to expand before repartitioning the nodes across the cluster.
_LEVELS_PER_STEP = 6


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def hypergeometric_sql(n_good: str, n_bad: str, draws: str, seed: str) -> str:
    """Build SQL that samples the number of good items in ``draws`` without replacement, deterministic for a ``seed``.

    Uses inverse CDF sampling. By Hoeffding's bound, the truncated tails have a probability below 1e-21, which is
    finer than the resolution of the uniform variate.
    """
    pmf_ratio = "double(urn.good - k) * (urn.draws - k) / (double(k + 1) * (urn.bad - urn.draws + k + 1))"

    def accumulate_pmf_sql(limit: str) -> str:
        return f"""aggregate(
            outcomes,
            named_struct('chance', 1D, 'sum', 0D, 'outcome', outcomes[0]),
            (walked, k) -> if(walked.sum > {limit}, walked,
                named_struct('chance', walked.chance * {pmf_ratio}, 'sum', walked.sum + walked.chance, 'outcome', k)))"""

    mean = "double(urn.draws) * urn.good / greatest(urn.good + urn.bad, 1)"
    half_width = (
        "5 * sqrt(least(urn.good, urn.bad, urn.draws, urn.good + urn.bad - urn.draws))"
    )
    # A rare source has Poisson-like tails, for which Bernstein's bound is tighter.
    min_expected = f"least({mean}, urn.good - {mean}, urn.draws - {mean}, urn.bad - urn.draws + {mean})"
    half_width = f"least({half_width}, 34 + 10 * sqrt(abs({min_expected})))"
    outcomes = f"""sequence(greatest(0, urn.draws - urn.bad, floor({mean} - {half_width})),
        least(urn.good, urn.draws, ceil({mean} + {half_width})))"""
    uniform = f"shiftrightunsigned(xxhash64({seed}), 11) / pow(2, 53)"
    sample = _let(
        "cut",
        f"{uniform} * {accumulate_pmf_sql('1e308D')}.sum",
        f"{accumulate_pmf_sql('cut')}.outcome",
    )
    urn = f"named_struct('good', bigint({n_good}), 'bad', bigint({n_bad}), 'draws', bigint({draws}))"
    return _let("urn", urn, _let("outcomes", outcomes, sample))


def _left_counts_sql(draws: str, depth: int, seed: str) -> str:
    """Build SQL for a multivariate hypergeometric sample of ``counts``, bisecting the sources ``depth`` times."""
    n_good = "counts[(2 * i + 1) * half] - counts[2 * i * half]"
    n_bad = "counts[(2 * i + 2) * half] - counts[(2 * i + 1) * half]"
    first_half_draws = hypergeometric_sql(
        n_good, n_bad, "drawn[i + 1] - so_far", f"{seed}, half, i"
    )
    half_sizes = ", ".join(str(1 << level) for level in reversed(range(depth)))
    return f"""aggregate(array({half_sizes}), array(0L, {draws}), (drawn, half) -> flatten(transform(drawn,
        (so_far, i) -> if(i = size(drawn) - 1, array(so_far), array(so_far, so_far + {first_half_draws})))))"""


def split_quotas(
    quotas: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Split ``quotas`` (source_number, blocks), numbered from 0 to ``n_sources - 1``, across equal-sized shards.

    Returns shard, source_number, blocks and first_rank, the number of that source's blocks in earlier shards. Each
    source's blocks sum exactly to its quota, and shard totals differ by at most one.
    """
    depth = max((n_sources - 1).bit_length(), 1)
    nodes = (
        quotas.selectExpr("sum(blocks) OVER (ORDER BY source_number) AS total")
        .selectExpr(
            "array_prepend(sort_array(collect_list(total)), 0L) AS counts",
            "nvl(max(total), 0) AS total",
        )
        .selectExpr(
            "0L AS shard",
            f"{n_shards}L AS end_shard",
            f"concat(counts, array_repeat(total, {(1 << depth) - n_sources})) AS counts",
            f"array_repeat(0L, {(1 << depth) + 1}) AS before",
        )
    )
    left_draws = "bigint(cast(element_at(counts, -1) AS decimal(20)) * (middle - shard) DIV (end_shard - shard))"
    children = """inline(array(
        struct(shard, middle AS end_shard, taken AS counts, before),
        struct(middle AS shard, end_shard, zip_with(counts, taken, (a, b) -> a - b) AS counts,
            zip_with(before, taken, (a, b) -> a + b) AS before)))"""
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STEP == 0:
            shuffle_partitions = int(
                quotas.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            nodes = materialize(nodes).repartition(min(shuffle_partitions, 1 << level))
        nodes = (
            nodes.selectExpr("*", "(shard + end_shard) DIV 2 AS middle")
            .selectExpr(
                "*",
                f"{_left_counts_sql(left_draws, depth, f'{seed}L, shard, end_shard')} AS taken",
            )
            .selectExpr(children)
            .where("shard < end_shard")
        )
    return (
        nodes.selectExpr(
            "*", f"explode(sequence(0, {(1 << depth) - 1})) AS source_number"
        )
        .selectExpr(
            "shard",
            "source_number",
            "counts[source_number + 1] - counts[source_number] AS blocks",
            "before[source_number + 1] - before[source_number] AS first_rank",
        )
        .where("blocks > 0")
    )
