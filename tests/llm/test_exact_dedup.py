"""Exact duplicates, held against plain grouping over small made-up rows."""

import hashlib

import numpy as np
import pytest

from starmart.llm import exact_dedup

DOCS = "doc_id long, text string, row string, digest int"


@pytest.mark.parametrize("low", [0, 3, 20])
def test_codes_give_back_the_numbers(low):
    random = np.random.default_rng(low)
    for n in (0, 1, 2, 1000):
        values = np.unique(random.integers(0, n * 2**low * 2 + 1, n))
        codes = exact_dedup.golomb_encode(values, low)
        assert np.array_equal(exact_dedup.golomb_decode(codes, len(values), low), values)


def test_codes_are_close_to_the_least_size():
    values = np.unique(np.random.default_rng(0).integers(0, 1 << 30, 1 << 14))
    # The gaps hold about 17.4 bits each.
    assert len(exact_dedup.golomb_encode(values, 15)) * 8 / len(values) < 17.7


def test_groups_equal_plain_grouping(spark):
    texts = [None, "", "", "a", "a ", "A", "long " * 30_000, "long " * 30_000 + "x", "é", "é"]
    rows = [(i, texts[i * i % len(texts)] if i % 3 else f"only {i}") for i in range(500)]
    rows += [(1000 + i, "very common") for i in range(600)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(7)).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    wanted = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == wanted


def test_repeated_and_missing_ids(spark):
    rows = [(5, "same"), (5, "same"), (3, "same"), (None, "same"), (None, "nameless"), (None, "nameless"), (None, "alone")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame([(*r, None, None) for r in rows], DOCS)).collect()
    same = [r for r in found if r.group_size == 4]
    assert len(same) == 4 and {r.keep_id for r in same} == {5}
    assert [r.doc_id for r in same if r.kept] == [5]
    nameless = [r for r in found if r.group_size == 2]
    assert len(nameless) == 2 and sum(r.kept for r in nameless) == 1 and {r.keep_id for r in nameless} == {None}
    assert [(r.keep_id, r.kept) for r in found if r.group_size == 1] == [(None, True)]


def test_no_documents_and_no_table_left_behind(spark):
    before = len(spark.catalog.listTables())
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert len(spark.catalog.listTables()) == before


def test_texts_stay_where_they_are_stored(spark, monkeypatch):
    """Messages and answers may be shuffled, whole texts only once they are suspected."""
    rows = spark.createDataFrame([(i, f"text {i}", None, None) for i in range(200)], DOCS)
    planned = []
    original = exact_dedup.stage

    def record(df, label):
        planned.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return original(df, label)

    monkeypatch.setattr(exact_dedup, "stage", record)
    exact_dedup.exact_duplicates(rows)
    plan = dict(planned)["groups"]
    # Below the grouping's own exchange, only the marks are exchanged.
    assert plan.count("Exchange hashpartitioning(block") == 1 and plan.count("Exchange hashpartitioning(digest") == 1
