"""Operators on texts, held against plain versions over small made-up rows."""

import random
import re
import string
import zlib

import numpy as np
import pytest
import xxhash

from starmart.llm import language, mixing, packing, secret_scan, simhash, token_counts, token_files
from starmart.llm.token_blocks import pack_ids, unpack_ids
from starmart.llm.tokens import text_encoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the tests, secrets included.
TEXTS = [
    "The quick brown fox jumps over the lazy dog and runs away from the angry bear.",
    "The quick brown fox jumps over the lazy dog and runs away from the angry bear!",
    None,
    "",
    " \n\t ",
    "one",
    "  two  spaces\n\nand lines\r\n don't stop <|endoftext|> 漢字 🙂 x'",
    "word " * 3000,
    "12345 !!! ...",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "a" if i % 3 else None, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, "b", 5)], DOCS)


def direct_ids(text):
    ids = text_encoder(tokenizer_file()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


def test_encoder_gives_the_tokenizers_ids():
    random = np.random.default_rng(0)
    parts = ["a", "the", "don't", " ", "  ", "\n", "\n\n", "\t", "é", "23", ",", "!!", "\xa0", "漢", "\x1c", "\r\n", "'", " the"]
    encoder = text_encoder(tokenizer_file())
    for _ in range(3000):
        text = "".join(random.choice(parts, random.integers(1, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == direct_ids(text)[:-1].tolist(), repr(text)


@pytest.mark.parametrize("largest", [1, 50256, 2**32 - 1])
def test_blocks_round_trip(largest):
    for n in (0, 1, 256, 1000):
        ids = np.random.default_rng(n).integers(0, largest, n, endpoint=True).astype("<u4")
        assert np.array_equal(unpack_ids(pack_ids(ids)), ids)
        assert np.array_equal(unpack_ids(pack_ids(ids), 1, 2), ids[256:512])


def test_token_files_keep_order_and_ids(spark, docs, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, tokenizer_file(), 2)
    found = token_files.document_tokens(token_files.read_token_files(spark, path), with_ids=True).orderBy("start").collect()
    wanted = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (name, text) in zip(found, wanted, strict=True):
        ids = direct_ids(text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (name, start, len(ids), zlib.crc32(ids))
        assert row.ids == ids.tolist()
        start += len(ids)


def test_token_files_of_no_documents(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "ids"), tokenizer_file(), 2)
    assert token_files.document_tokens(token_files.read_token_files(spark, str(tmp_path / "ids"))).count() == 0


def test_separators_are_stitched_across_blocks(spark):
    flat = np.array([5, 9, 9, 1, 2, 3, 4, 5, 6, 9, 7, 8], "<u2")
    blocks = [(0, i, flat[a : a + 3].tobytes()) for i, a in enumerate(range(0, 12, 3))] + [(0, 9, b""), (1, 0, np.array([9], "<u2").tobytes()), (2, 0, None)]
    found = token_counts.count_tokens(spark.createDataFrame(blocks, "file long, block long, ids binary"), 9).orderBy("file", "document").collect()
    assert [tuple(r) for r in found] == [(0, 0, 0, 2, True), (0, 1, 2, 1, True), (0, 2, 3, 7, True), (0, 3, 10, 2, False), (1, 0, 0, 1, True)]


def test_packing_places_every_id_once(docs):
    layout = packing.pack_pieces(packing.document_pieces(docs, tokenizer_file(), 2, 64), 64)
    rows = layout.collect()
    assert sum(r.length for r in rows) == sum(len(direct_ids(r.text)) for r in docs.collect())
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64
    assert packing.pack_pieces(packing.document_pieces(docs.limit(0), tokenizer_file(), 2)).count() == 0


def test_packed_ids_are_the_documents(docs):
    unique = docs.where("doc_id in (0, 5, 7)").dropDuplicates(["doc_id"])
    layout = packing.pack_pieces(packing.document_pieces(unique, tokenizer_file(), 2, 64), 64)
    sequences = {r.sequence_id: r.ids for r in packing.packed_ids(unique, layout, tokenizer_file(), 2).collect()}
    for r in layout.collect():
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == direct_ids(TEXTS[r.doc_id])[r.start : r.start + r.length].tolist()


def test_two_pieces_replace_a_loose_one():
    # 60 and 30 leave 10 of 100; 21 and 19 fill the place of 30 exactly.
    sequence, _ = packing.best_two_fit(np.array([60, 30, 21, 19]), 100)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    assert [simhash.fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


def test_fingerprints_within_three_bits_share_a_key():
    random = np.random.default_rng(1)
    values = random.integers(0, 2**64, 3000, dtype=np.uint64)
    for bits in (0, 1, 2, 3):
        changed = values.copy()
        for row, places in enumerate(random.permuted(np.tile(np.arange(64), (len(values), 1)), axis=1)[:, :bits]):
            for p in places:
                changed[row] ^= np.uint64(1) << np.uint64(p)
        a, b = (set(zip(*(x.tolist() for x in simhash.golay_keys(v)), strict=True)) for v in (values, changed))
        assert {place for place, _ in a & b} == set(range(len(values)))


def test_near_duplicates_are_the_components(docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(2, 2), (3, 2), (4, 2), (5, 5), (7, 7), (0, 0)} <= found and len(found) == 10
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == len(set(kept)) and 2 in kept and 3 not in kept and None in kept
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_or_have_none_stay(spark):
    texts = [(1, "a first text on rivers"), (1, "quite another one about hills"), (None, "one without an id"), (None, "and one more of these"), (None, "a first text on rivers")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in [*texts, texts[1], texts[2]]], DOCS)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and set(kept) == set(texts[:4])


def test_languages_are_told_by_spans(spark, docs):
    random = np.random.default_rng(2)
    words = {"en": ["the", "thing", "with", "and", "other"], "fr": ["été", "quelle", "une", "mais", "où"], "ru": ["это", "она", "было", "что"]}
    text = lambda lang, n: " ".join(random.choice(words[lang], n))
    rows = [(i, text(lang, 40), lang, None, None) for i, lang in enumerate(["en", "fr", "ru"] * 20)]
    model = language.learn_languages(spark.createDataFrame(rows, DOCS))
    mixed = f"{text('en', 30)}. {text('fr', 20)}"
    asked = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !?"), (4, text("ru", 9))], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(asked, model, spans=True).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "und", "und", "ru"] and found[2].score == 0
    assert [s.lang for s in found[1].spans] == ["en", "fr"] and found[1].spans[1].end == len(mixed)
    kept = language.keep_languages(docs, model, 0.4)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {t for t in [*TEXTS, "no id"] if t and re.search(r"[^\W\d_]", t)}
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(asked, nothing).collect()} == {"und"}


def test_secrets_are_found_and_masked(spark):
    key, code = "AKIA" + "Q7ZX" * 4, "0123456789abcdef" * 2
    texts = [f"my Password = 'hunter22' and {key}", f"é token=abc {code}", None, "", "plain words only", "secret=token: abcdefgh", "Zq8Lw3Rt9Xv2Bn7Mk4Jp6Hs1Df5Gc0Ty"]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    assert found[0].spans == "assign:3:23,access:29:49"
    assert found[1].spans == "hex:12:44" and (found[1].n_assign, found[1].n_hex) == (0, 1)
    assert [found[i].spans for i in (2, 3, 4, 5)] == [""] * 4
    assert found[6].spans == "random:0:32" and found[6].n_random == 1
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1].text == "é token=abc [secret]" and masked[1].n_chars == 20
    assert masked[2].text is None and masked[4].text == "plain words only" and len(masked) == 7


def test_random_values_behind_equals_signs_are_found(spark):
    # Keys made up for the test.
    key = "Zq8Lw3Rt9Xv2Bn7Mk4Jp6Hs1Df5Gc0TyQe4Ua7Wi"
    texts = [f"export AWS_SECRET_ACCESS_KEY={key}", f"https://a.example/x?sig={key[:34]}==&page=2", "NAME=value"]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], DOCS)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {0: "export AWS_SECRET_ACCESS_KEY=[secret]", 1: "https://a.example/x?sig=[secret]&page=2", 2: "NAME=value"}


def test_few_ordinary_identifiers_count_as_random(spark):
    # Identifiers and keys made up for the test.
    rng = random.Random(3)
    words = "order customer shipping label report daily archive python config holiday garden maison voiture strasse zeitung ciudad ventana".split()
    joined = ["-".join, "_".join, "/".join, "".join, lambda w: "".join(x.title() for x in w)]
    names = [joined[i % 5]([*rng.choices(words, k=4), str(i)]) for i in range(4000)]
    signs = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(signs, k=32)) for _ in range(100)]
    docs = spark.createDataFrame([(i, f"see {t} here", "en", "a", None) for i, t in enumerate(names + keys)], DOCS)
    found = [r.doc_id for r in secret_scan.find_secrets(docs).where("spans <> ''").collect()]
    assert sum(i >= len(names) for i in found) >= 95
    assert sum(i < len(names) for i in found) <= 0.01 * len(found)


def test_secrets_of_an_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_mixture_repeats_small_sources(spark):
    rows = [(i, "w " * 9, None, "big" if i < 640 else "small" if i < 720 else None, None) for i in range(730)]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = mixing.mix_sources(docs, mixing.MixtureTarget(repeats=2.5))
    counts = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert counts["big"] == 640 and counts[None] == pytest.approx(25, abs=1) and 80 < counts["small"] < 200
    assert drawn.where("mix_position < 0 or mix_position > 1").count() == 0
    half = mixing.mix_sources(docs, mixing.MixtureTarget(repeats=1.0), budget=2555)
    assert {r.source: r["count"] for r in half.groupBy("source").count().collect()} == {"big": 320, "small": 40, None: 5}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_exponent_meets_an_entropy(spark):
    sources = spark.createDataFrame([(900,), (90,), (10,)], "tokens long")
    x = mixing.fit_exponent(sources, mixing.MixtureTarget(repeats=None, entropy=0.8))
    p = np.array([0.9, 0.09, 0.01]) ** x
    p /= p.sum()
    assert -(p * np.log(p)).sum() == pytest.approx(0.8, abs=1e-5)
