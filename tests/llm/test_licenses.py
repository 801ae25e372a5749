from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from isohyet.llm import jobs, licenses
from isohyet.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
    get_builtin_templates,
    load_templates,
)
from tests.building import values
from tests.llm.corpora import (
    to_binary_array,
    documents,
    apply_random_edits,
    generate_text,
    read_texts_by_id,
)

# License notices in the sample corpus, mapped to their license IDs.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def detect_license_ids(*texts: str) -> list[list[str]]:
    matches = licenses.TemplateIndex(get_builtin_templates(), 0.85).search(
        to_binary_array(texts)
    )
    return [[match.license for match in text_matches] for text_matches in matches]


def test_license_scan_finds_exactly_the_sample_corpus_notices(spark, sample_source):
    texts = read_texts_by_id(sample_source)
    actual = {
        row.doc_id: set(row.licenses)
        for row in jobs.license_scan(spark, sample_source).collect()
    }
    normalised_texts = {
        doc_id: " ".join(licenses.normalised_words(text))
        for doc_id, text in texts.items()
    }
    normalised_notices = {
        " ".join(licenses.normalised_words(notice)): name
        for notice, name in NOTICES.items()
    }
    assert actual == {
        doc_id: {name for notice, name in normalised_notices.items() if notice in text}
        for doc_id, text in normalised_texts.items()
    }
    assert set().union(*actual.values()) == set(NOTICES.values())


def test_each_template_matches_only_its_license_inside_a_comment():
    templates = get_builtin_templates()
    comments = (
        "\n * ".join(
            [generate_text(1), *template.text.upper().split(), generate_text(2)]
        )
        for template in templates
    )
    assert detect_license_ids(*comments) == [
        [template.license] for template in templates
    ]


def test_tolerates_edits_but_rejects_different_name_or_version():
    mit_text = next(
        template.text
        for template in get_builtin_templates()
        if template.license == "MIT"
    )
    assert detect_license_ids(
        f"© 2020 Someone. All rights reserved.\n{apply_random_edits(mit_text, 1, 5)}",
        "distributed under the MIT licence",
        "Released under the Example License.",
        "Licensed under the GNU General Public License, version 7.",
    ) == [["MIT", ALL_RIGHTS_RESERVED], ["MIT"], [], []]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9])
def test_pruned_search_matches_brute_force(threshold):
    rng = random.Random(threshold)
    for _ in range(20):
        template = rng.choices("abcde", k=rng.randint(2, 12))
        texts = [
            rng.choices("abcdef", [20, 2, 2, 2, 2, 1], k=rng.randrange(50))
            for _ in range(10)
        ]
        index = licenses.TemplateIndex(
            [LicenseTemplate("T", " ".join(template))], threshold
        )
        for text, matches in zip(
            texts, index.search(to_binary_array(map(" ".join, texts)))
        ):
            template_bigrams = set(pairwise(template))
            passage_bigrams = (
                set(pairwise(text[start:end]))
                for start, end in combinations(range(len(text) + 1), 2)
            )
            best_dice = max(
                (
                    2
                    * len(template_bigrams & bigrams)
                    / (len(template_bigrams) + len(bigrams))
                    for bigrams in passage_bigrams
                ),
                default=0,
            )
            assert [match.dice for match in matches] == [best_dice] * (
                best_dice >= threshold
            )


def test_custom_template_matches_report_byte_offsets(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("For use in this house only.")
    matches_df = licenses.detect_licenses(
        documents(spark, [(1, "é for use in THIS house only!")]),
        load_templates(tmp_path),
    )
    assert values(matches_df, "matches") == [([("House-1.0", 1.0, 5, 3, 29)],)]


def test_repeated_edited_license_is_matched_once():
    mit_text = next(
        template.text
        for template in get_builtin_templates()
        if template.license == "MIT"
    )
    assert detect_license_ids(apply_random_edits(mit_text, 1, 3) * 500) == [["MIT"]]
