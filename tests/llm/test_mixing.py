from __future__ import annotations

from collections import Counter

import pytest

from isohyet.llm import mixing
from tests.building import values
from tests.llm.brute_force import words
from tests.llm.corpora import documents, generate_text

# In code point order, these sources get weights 5, 2, 1, 5 and 2. The first is too small to fill its share.
DOCS_PER_SOURCE = {"Z": 4, "a": 40, "b": 60, "é": 70, None: 50}
ROWS = [
    (100 * rank + n, generate_text((rank, n), 10 + n % 41), "en", source)
    for rank, (source, count) in enumerate(DOCS_PER_SOURCE.items())
    for n in range(count)
]
WEIGHTS = dict(zip(DOCS_PER_SOURCE, [5, 2, 1, 5, 2]))
OPTIONS = {"block_words": 4, "shard_blocks": 300}


@pytest.fixture(scope="module")
def mix(spark) -> mixing.Mix:
    return mixing.plan_mix(
        documents(spark, ROWS), mixing.round_robin_weights([5, 2, 1]), **OPTIONS
    )


def count_words_by_source() -> Counter:
    return Counter(source for _, text, _, source in ROWS for _ in words(text))


def test_targets_redistribute_excess_and_are_met_within_half_a_block(mix):
    word_counts, capped = count_words_by_source(), set()
    while True:
        remaining_budget = 1.5 * word_counts.total() - sum(
            2 * word_counts[source] for source in capped
        )
        words_per_weight = remaining_budget / sum(
            weight for source, weight in WEIGHTS.items() if source not in capped
        )
        if capped == (
            capped := {
                source
                for source in word_counts
                if words_per_weight * WEIGHTS[source] > 2 * word_counts[source]
            }
        ):
            break
    assert 0 < len(capped) < len(word_counts)
    totals = (
        mix.documents.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    assert len(totals) == len(word_counts)
    for source, size, target, sampled_words in totals:
        assert size == word_counts[source] and target == pytest.approx(
            min(words_per_weight * WEIGHTS[source], 2 * size)
        )
        assert abs(sampled_words - target) <= 2
    assert mix.documents.where(
        "taken > 2 * size OR target >= source_size AND taken < size"
    ).isEmpty()


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    quotas = {(shard, source): count for shard, source, count in values(mix.quotas)}
    word_counts = count_words_by_source()
    allocated, expected = Counter(), Counter()
    for block_index in range(sum(quotas.values())):
        eligible_sources = (
            source
            for source in DOCS_PER_SOURCE
            if 4 * allocated[source] < 2 * word_counts[source]
        )
        selected_source = max(
            eligible_sources,
            key=lambda source: WEIGHTS[source] / (2 * allocated[source] + 1),
        )
        allocated[selected_source] += 1
        expected[block_index // 300, selected_source] += 1
    assert quotas == expected


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    def collect_plan(seed):
        docs_df = documents(spark, reversed(ROWS)).repartition(5)
        return values(
            mixing.plan_mix(
                docs_df, mixing.weights_by_name(WEIGHTS), seed=seed, **OPTIONS
            ).documents
        )

    assert collect_plan(0) == values(mix.documents) != collect_plan(1)


def test_materialized_mix_contains_exactly_the_sampled_words(spark, mix):
    word_counts = Counter()
    texts = {doc_id: text for doc_id, text, *_ in ROWS}
    mixed_df = mixing.materialize_mix(documents(spark, ROWS), mix)
    for doc_id, text, n_chars in values(mixed_df, "doc_id", "text", "n_chars"):
        original_words = iter(words(texts[doc_id]))
        assert n_chars == len(text) and all(
            word in original_words for word in words(text)
        )
        word_counts[doc_id] += len(words(text))
    assert word_counts == Counter(dict(values(mix.documents, "doc_id", "taken")))


def test_unweighted_source_is_not_sampled_even_if_budget_is_unmet(spark):
    docs_df = documents(
        spark, [(1, "a b c", "en", "wanted"), (2, generate_text(2), "en", "other")]
    )
    plan = mixing.plan_mix(docs_df, mixing.weights_by_name({"wanted": 1}))
    assert values(plan.documents, "doc_id", "target", "taken") == [(1, 6, 6), (2, 0, 0)]
