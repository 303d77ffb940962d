"""Tests for line deduplication against SQL and brute-force references, including incremental inserts and deletes."""

from collections import defaultdict

import numpy as np

from haunts.llm import queries, queries_sql
from haunts.llm.kernels.cuckoo import CuckooFilter
from haunts.llm.line_dedup import LineIndex, deduplicate_lines, restore_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_from_rows,
    query_documents,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_tables_equal, tuples

# Synthetic boilerplate.
FOOTER = "All rights reserved by nobody at all"
TEXTS = [
    *EDGE_CASE_TEXTS,
    FOOTER,
    f"  {FOOTER.upper()}\r\nown line\n{FOOTER}\n",
    f"first\n\n{FOOTER}\n{FOOTER}",
    *["é" * 19 + "\n" + "é" * 20] * 3,
    "É" * 20,
    *["a line in only two documents\n" * 3] * 2,
    *[generate_prose(1, 20_000, per_line=5)] * 3,
]


def brute_force(texts):
    def normalize(line):
        return line.encode().strip().lower().decode()

    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id in lines:
        for line in lines[doc_id]:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    return {
        n: "\n".join(
            line for line in lines[n] if canonical_doc_ids.get(normalize(line), n) == n
        )
        for n in lines
    }


def collect_texts(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_query_matches_sql(spark, small_folder, tmp_path):
    for folder in (small_folder, write_documents(tmp_path, TEXTS)):
        assert_tables_equal(
            queries.deduplicated_lines(spark, folder),
            query_documents(folder, queries_sql.DEDUPLICATED_LINES),
        )


def test_dropped_lines_can_be_restored(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("haunts.llm.frames.MOST_BROADCAST_NUMBERS", -1)
    result = deduplicate_lines(
        with_conflicting_columns(
            make_corpus(spark, TEXTS), "dropped", "shard", "keeper", "_cut_id"
        )
    )
    assert collect_texts(result) == brute_force(dict(enumerate(TEXTS)))
    assert collect_texts(restore_lines(result)) == {
        doc_id: text or "" for doc_id, text in enumerate(TEXTS)
    }
    assert result.first().keeper == "theirs"


def test_duplicate_rows_count_as_one_document(spark):
    documents = make_corpus(spark, [FOOTER, FOOTER])
    assert [
        row.text for row in deduplicate_lines(documents.union(documents)).collect()
    ] == [FOOTER] * 4


def test_rows_with_same_id_drop_lines_independently(spark):
    rows = [
        *[(1, f"a\nb\n{FOOTER}")] * 3,
        (1, "short"),
        (1, f"{FOOTER}\nc\nd"),
        (2, FOOTER),
        (3, FOOTER),
    ]
    result = deduplicate_lines(make_corpus_from_rows(spark, rows))
    actual = sorted(
        (row.doc_id, row.text, len(row.dropped)) for row in result.collect()
    )
    assert actual == [
        *[(1, "a\nb", 1)] * 3,
        (1, "c\nd", 1),
        (1, "short", 0),
        (2, "", 1),
        (3, FOOTER, 0),
    ]
    assert tuples(restore_lines(result)) == sorted(rows)


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    def assert_matches_brute_force(index):
        assert collect_texts(
            index.deduplicate(make_corpus(spark, texts))
        ) == brute_force(texts)

    texts = {n: f"{FOOTER}\n{generate_prose(n % 2, 30)}" for n in range(5)}
    index = LineIndex.build(make_corpus(spark, texts), shards=2)

    # This batch replaces a document, adds more duplicate lines, and overflows both cuckoo filters.
    batch = {
        4: "changed",
        5: generate_prose(1, 30),
        **{n: generate_prose(7, 3000) for n in (6, 7, 8)},
    }
    texts |= batch
    index.insert(make_corpus(spark, batch)).save(str(tmp_path))
    index = LineIndex.load(spark, str(tmp_path))
    assert_matches_brute_force(index)
    assert collect_texts(
        index.deduplicate(make_corpus(spark, {6: "edited since"}))
    ) == {6: "edited since"}

    texts = {n: text for n, text in texts.items() if n not in (3, 8)}
    index = index.delete(make_corpus(spark, {3: None, 8: None, 99: None}))
    assert_matches_brute_force(index)
    num_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.content, "<u2"))
        for row in index.filters.collect()
    )
    assert num_fingerprints == index.counts.filter("n_documents >= 3").count() == 1


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_corpus(spark, [])).collect() == []


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 30_000)
    )
    cuckoo = CuckooFilter(CuckooFilter.of(members[:16_000]).to_bytes())
    assert cuckoo.insert(members[16_000:])
    assert (
        cuckoo.contains(members).all() and cuckoo.contains(non_members).mean() < 0.001
    )
    cuckoo.remove(members[::2])
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 0.001
    )
    assert not cuckoo.insert(non_members)
