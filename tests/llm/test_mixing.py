import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from meterbook.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from meterbook.llm.shard_quotas import hypergeometric_sql, split_quotas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

RECIPE = MixConfig(weights=(5, 2, 1), block_words=40, min_shards=5)
SOURCES = ["B", "a", "a", "a", "a", "a", "b", "é", None, "😀", "￮"]
ROWS = [(n, random_text(n, 1 + n * 7 % 90), None, SOURCES[n % 11]) for n in range(220)]
ROWS += [(300, "tiny", None, "A"), (301, None, None, "empty")]
ROWS += [(400 + n, text, None, "b") for n, text in enumerate(EDGE_CASE_TEXTS)]


def reference_mixing_targets(sizes: dict, weights: tuple) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: weights[n % len(weights)] for n, name in enumerate(names)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            name
            for name in uncapped_weights
            if uncapped_weights[name] * rate > 3 * sizes[name]
        ]
        if not sources_over_cap:
            return targets | {
                name: weight * rate for name, weight in uncapped_weights.items()
            }
        for name in sources_over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


@pytest.mark.parametrize(
    "good, bad, draws",
    [(6, 9, 7), (5, 2, 6), (0, 4, 2), (3, 0, 3), (0, 0, 0), (400, 10**5, 500)],
)
def test_samples_follow_hypergeometric_distribution(spark, good, bad, draws):
    observed_counts = Counter(
        k
        for (k,) in spark.range(4000)
        .selectExpr(hypergeometric_sql(good, bad, draws, "id"))
        .collect()
    )
    pmf = {
        k: comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)
        for k in range(draws + 1)
    }
    assert all(pmf[k] > 0 for k in observed_counts)
    assert all(
        abs(observed_counts[k] / 4000 - probability) < 0.03
        for k, probability in pmf.items()
    )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    samples = np.array(
        spark.range(60)
        .selectExpr(hypergeometric_sql(10**8, 10**8, 10**8, "id"))
        .collect()
    )
    assert abs(samples.mean() - 5e7) < 1500 and 2500 < samples.std() < 4600


def test_split_quotas_randomly_allocates_exact_totals_to_balanced_shards(spark):
    quotas = [9000, 0, 1, 3000, 6002]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_number int, blocks long"
    )
    allocations = np.zeros((100, 5), int)
    for shard, source, blocks, first_rank in collect_sorted_rows(
        split_quotas(quotas_df, 5, 100, seed=1)
    ):
        assert first_rank == allocations[:, source].sum()
        allocations[shard, source] = blocks
    assert allocations.sum(axis=0).tolist() == quotas and set(
        allocations.sum(axis=1)
    ) == {180, 181}
    assert 5 < allocations[:, 0].std() < 8.5


def test_plan_meets_capped_source_targets_and_is_deterministic(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    summary_df = plan_mix(docs, RECIPE).summary()
    summary_rows = collect_sorted_rows(summary_df)
    sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(spaced_words(text))
    targets = reference_mixing_targets(sizes, RECIPE.weights)
    for (doc_id, text, _, source), row in zip(ROWS, summary_rows, strict=True):
        assert row[:4] == (
            doc_id,
            len(spaced_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row[4] <= 3 * row[1]
        sampled_words[source] += row[4]
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    assert (
        collect_sorted_rows(plan_mix(docs.repartition(7), RECIPE).summary())
        == summary_rows
    )
    assert not re.search(
        "Python|InArrow|Pandas|NestedLoop", get_executed_plan(summary_df)
    )


def test_named_weights_exclude_unlisted_sources_and_respect_epoch_cap(spark):
    sources_df = spark.createDataFrame(
        [("a", 10), ("b", 100), ("c", 50), (None, 40)],
        "source string, source_size long",
    )
    weights = {"a": 8, "b": 1, None: 1}
    small_budget_targets, large_budget_targets = (
        collect_sorted_rows(
            compute_source_targets(sources_df, MixConfig(weights, multiplier)),
            "source",
            "target",
        )
        for multiplier in (1, 9)
    )
    assert small_budget_targets == [(None, 85), ("a", 30), ("b", 85), ("c", 0)]
    assert large_budget_targets == [(None, 120), ("a", 30), ("b", 300), ("c", 0)]


def test_mix_contains_sampled_words_with_sequential_positions_per_shard(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS[:100] + ROWS[:3] + [(None, "no id here", None, "a")])
    )
    mixed_df = mix_sources(docs, RECIPE)
    rows = mixed_df.collect()
    assert mixed_df.columns == [*docs.columns, "shard", "position", "epoch", "taken"]
    assert all(len(spaced_words(row.text)) == row.taken for row in rows)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert (
        abs(
            sum(row.taken for row in rows)
            - 3
            - sum(len(spaced_words(row[1])) for row in ROWS[:100])
        )
        <= 4
    )
    for shard in range(5):
        positions = [row.position for row in rows if row.shard == shard]
        assert positions and positions == list(range(len(positions)))


def test_handles_empty_input_and_null_text(spark):
    assert mix_sources(documents(spark, []), RECIPE).isEmpty()
    assert collect_sorted_rows(
        plan_mix(documents(spark, [None]), RECIPE).summary()
    ) == [(0, 0, 0, 0, 0, [])]
