"""Spelling variants, held against a plain search over small made-up words."""

from collections import Counter

import numpy as np
import pytest

from starmart.llm import spelling_variants as variants

WORDS = "word string, n long"


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + x + word[i:] for x in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + x + word[i + 1 :] for x in letters)


def plain(counts, ratio=5):
    letters = {x for w in counts for x in w}
    near = {w: sorted({e for e in edits(w, letters) if e in counts and e != w}, key=lambda e: (-counts[e], e)) for w in counts}
    form = {w: found[0] if found and counts[found[0]] >= ratio * n else None for (w, n), found in zip(counts.items(), near.values(), strict=True)}
    told = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        told[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return told


@pytest.fixture(scope="module")
def counts():
    random = np.random.default_rng(0)
    letters = list("abcdéÿ")
    found = {"".join(random.choice(letters, random.integers(1, 7))): int(5 ** random.integers(0, 6)) for _ in range(900)}
    # A chain of forms, equally frequent forms, equal letters in a row, and a very long word.
    found |= {"colour": 10_000, "color": 1_000, "colr": 100, "clr": 10, "cr": 1, "aaaaaaaa": 7, "aaaaaaa": 50, "bbbbbbbb": 50, "x" * 3000: 9, "x" * 2999: 90, "漢字": 2, "漢": 30}
    return found


@pytest.mark.parametrize("filter_words", [variants.FILTER_WORDS, 150])
def test_variants_equal_a_plain_search(spark, monkeypatch, counts, filter_words):
    monkeypatch.setattr(variants, "TASK_WORDS", 200)
    monkeypatch.setattr(variants, "filter_rounds", lambda sizes, made=variants.filter_rounds: made(sizes, filter_words))
    found = variants.spelling_variants(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain(counts)
    assert len(found) == len(counts)


def test_rounds_hold_a_bounded_number_of_words():
    rounds = variants.filter_rounds({3: 5, 4: 100, 5: 250, 6: 1}, 100)
    assert [sorted(r) for r in rounds] == [[3], [4], [5], [5], [5, 6]]
    assert all(s.blocks <= 51 for r in rounds for s in r.values())


def test_words_of_documents(spark):
    rows = [(1, "Don't stop, ÉCOLE école naïve×2 A1b"), (2, None), (3, ""), (None, "stop")]
    words = variants.document_words(spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, word string"))
    found = Counter(r.word for r in words.collect())
    # Only A-Z are put in lower case.
    assert found == Counter(["don", "t", "stop", "École", "école", "naïve×", "a", "b", "stop"])
    assert [(r.word, r.n) for r in variants.vocabulary(words, 4, 2).collect()] == [("stop", 2)]


def test_odd_rows_and_no_words(spark):
    rows = [("same", 2), ("same", 3), (None, 7), ("sane", 25)]
    found = {r.word: (r.form, r.n, r.n_near) for r in variants.spelling_variants(spark.createDataFrame(rows, WORDS)).collect()}
    assert found == {"same": ("sane", 5, 1), "sane": (None, 25, 1)}
    assert variants.spelling_variants(spark.createDataFrame([], WORDS)).count() == 0
