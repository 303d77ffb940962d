"""Test quality rules against reference SQL, synthetic low-quality texts and the labelled sample."""

import pytest

from haunts.llm import queries, queries_sql
from haunts.llm.quality import COUNT_METRICS, QualityRule, apply_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    query_documents,
    generate_prose,
    read_labels,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_tables_equal, physical_plan

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "n_words": generate_prose(1, 49),
    "repeat_word_share": generate_prose(2, 60) + " " + generate_prose(2, 60),
    "mean_word_length": generate_prose(3, 100).replace("a", "a" * 60),
    "symbols_per_word": generate_prose(4, 100).replace(" ", " | "),
    "exclamations_per_word": generate_prose(5, 100).replace(" ", "!! "),
    "letter_word_share": generate_prose(6, 60)
    + " "
    + " ".join(map(str, range(100, 160))),
    "stop_word_share": " ".join(f"word{n}" for n in range(80)),
    "duplicate_line_share": generate_prose(7, 400, per_line=400) + "\nhome" * 5,
    "bullet_line_share": "- " + generate_prose(8, 100).replace("\n", "\n- "),
    "ellipsis_line_share": generate_prose(9, 100).replace(".", "..."),
}


def test_quality_counts_match_sql(spark, small_folder, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "a b c x a b c\n \n \nq\nq",
    ]
    for folder in (small_folder, write_documents(tmp_path, texts)):
        actual = queries.quality_verdicts(spark, folder)
        assert_tables_equal(
            actual.drop("kept", "failed_rules"),
            query_documents(folder, queries_sql.QUALITY_COUNTS),
        )
        assert actual.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_its_low_quality_text(spark):
    actual = collect_by_id(apply_rules(make_corpus(spark, LOW_QUALITY_TEXTS.values())))
    for doc_id, rule in enumerate(LOW_QUALITY_TEXTS):
        assert rule in actual[doc_id].failed_rules and not actual[doc_id].kept


def test_keeps_minimum_length_and_very_long_prose(spark):
    documents = make_corpus(spark, [generate_prose(1, 50), generate_prose(2, 200_000)])
    assert sorted(
        row.n_words for row in apply_rules(documents).filter("kept").collect()
    ) == [50, 200_000]


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    documents = with_conflicting_columns(make_corpus(spark, [None]), "kept", "N_WORDS")
    first, second = apply_rules(documents.union(documents)).collect()
    assert first == second
    assert first.kept is False and first["odd.name"] == "theirs"
    assert all(first[name] == 0 for name in COUNT_METRICS)
    assert apply_rules(make_corpus(spark, [])).collect() == []


def test_custom_rules_override_defaults(spark):
    documents = make_corpus(spark, ["yksi ja kaksi", "one two three"])
    actual = collect_by_id(
        apply_rules(
            documents, [QualityRule("stop_word_share", at_least=0.3)], stop_words={"ja"}
        )
    )
    assert [actual[0].kept, actual[1].kept] == [True, False]
    assert all(row.kept for row in apply_rules(documents, []).collect())
    with pytest.raises(ValueError, match="beauty"):
        apply_rules(documents, [QualityRule("beauty", at_least=1)])


def test_quality_verdicts_match_labels(spark, medium_folder):
    result = queries.quality_verdicts(spark, medium_folder)
    actual = collect_by_id(result)
    labels = read_labels(medium_folder, "quality")
    good_kept = [
        actual[doc_id].kept
        for doc_id, label in labels.items()
        if label and not actual[doc_id].base_failed
    ]
    bad_kept = [actual[doc_id].kept for doc_id, label in labels.items() if not label]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.02 * len(
        bad_kept
    )
    assert not any(
        operator in physical_plan(result) for operator in ("Exchange", "Python")
    )
