from __future__ import annotations

import numpy as np

from isohyet.llm import jobs, quality
from isohyet.llm.quality import Rule
from tests.building import values
from tests.comparing import run_duckdb_query
from tests.llm.corpora import documents, generate_text


def test_each_rule_rejects_matching_low_quality_text(spark):
    # These texts are corrupted on purpose.
    words = generate_text(1).split()
    texts_by_rule = {
        None: generate_text(1),
        "too_short": generate_text(1, 49),
        "repeated_phrases": " ".join(words[:30] * 3),
        "repeated_lines": "\n".join(
            f"{generate_text(n, 30)}\nmenu\nhome" for n in range(6)
        ),
        "many_symbols": " ".join(
            word + "#" * (n % 5 == 0) for n, word in enumerate(words)
        ),
        "tiny_words": " ".join(chr(0x4E00 + n) for n in range(99)),
        "huge_words": " ".join(word * 5 for word in words),
        "mostly_capitals": generate_text(1).upper(),
        "mostly_digits": " ".join(map(str, range(100, 199))),
    }
    result_df = quality.evaluate_rules(
        documents(spark, enumerate(texts_by_rule.values()))
    )
    assert values(result_df) == [
        (n, rule is None, rule) for n, rule in enumerate(texts_by_rule)
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejected = np.array(
        [[1, 1, 1, 1, 0], [1, 1, 1, 0, 0], [1, 1, 1, 0, 0], [0, 0, 0, 0, 1]], bool
    )
    assert quality.order_rules_by_efficiency(np.array([10, 1, 1.5, 2]), rejected) == [
        1,
        3,
        0,
        2,
    ]


def test_expensive_rule_runs_last_and_skips_rejected_documents(spark):
    evaluated_count = spark.sparkContext.accumulator(0)

    def expensive_predicate(metrics):
        evaluated_count.add(len(metrics.texts))
        np.sort(np.random.default_rng(0).random(1_000_000))
        return metrics["n_words"] < 10

    rules = [
        Rule("costly", expensive_predicate),
        Rule("cheap", lambda metrics: metrics["n_words"] < 8),
    ]
    result_df = quality.evaluate_rules(
        documents(spark, [(n, generate_text(n, n)) for n in range(12)]), rules
    )
    evaluated_count.value = 0
    rejected_by = [rule for _, rule in values(result_df, "doc_id", "rejected_by")]
    assert rejected_by == ["cheap"] * 8 + ["costly"] * 2 + [None] * 2
    assert evaluated_count.value == 4


def test_quality_verdicts_match_labels(spark, sample_source):
    accuracy_sql = """SELECT avg((kept = (quality = 1))::INTEGER)
        FROM result JOIN labels USING (doc_id) WHERE n_words >= 50"""
    result_df = jobs.quality_verdicts(spark, sample_source)
    assert (
        run_duckdb_query(sample_source, accuracy_sql, result=result_df)[0][0].as_py()
        > 0.99
    )
