"""Input that is rare but must not change what the operators return, made up for the tests."""

import numpy as np
import pytest

from starmart.llm import embedding_dedup, html_text, language, mixing, neighbours, simhash
from starmart.llm.tokens import text_encoder, tokenizer_file


def test_names_of_special_tokens_give_their_ids():
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(tokenizer_file())
    for text in ("<|endoftext|>", "words before <|endoftext|> and after\n", "a<|endoftext|>b <|endoftext", "plain text"):
        ids = np.frombuffer(text_encoder(tokenizer_file()).encode(text), "<u4").tolist()
        assert ids == direct.encode(text, add_special_tokens=False).ids
    plain = np.frombuffer(text_encoder(tokenizer_file(), plain=True).encode("<|endoftext|>"), "<u4")
    assert len(plain) > 1


def test_vectors_are_compared_with_those_of_their_length(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(10, [1.0, 2.0, 3.0]), (11, [1.0, 2.0, 3.0]), (12, [5.0]), (13, [2.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(links) == 9 and links[10] == links[11] == (1, 10) and links[12] == (0, 12) and links[3] == (2, 2)
    near = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, "vec_id >= 4").collect()}
    assert near == {(4, i) for i in range(4)} | {(10, 11), (11, 10)}


def test_paths_through_more_than_127_languages():
    scores = np.full((5, 300), -9.0, np.float32)
    scores[:3, 180] = scores[3:, 299] = 9
    assert language.best_paths(scores, np.array([5]), 1.0).tolist() == [180] * 3 + [299] * 2


def test_columns_named_like_inner_ones_are_kept(spark):
    docs = spark.createDataFrame([(1, "same words here", "x"), (2, "same words here", "y"), (3, "something else entirely now", "z")], "doc_id long, text string, _row string")
    assert [r.component_id for r in simhash.near_duplicates(docs).orderBy("doc_id").collect()] == [1, 1, 3]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r._row for r in kept.collect()) == ["x", "z"]


@pytest.mark.parametrize(
    "page",
    [
        "<body><form id=page><nav>Menu</nav><div>All of it</div></form>",
        "<form><header>Top</header><main>All of it<form>Mail</form></main></form>",
        "<header><h1>Site</h1><main>All of it</main></header>",
        "<header>Site</header><p>All of it</p><form>Search</form>",
    ],
)
def test_frames_around_the_article_do_not_hide_it(page):
    assert html_text.main_text(page) == "All of it"


def test_texts_without_spaces_count_their_tokens(spark):
    texts = ["the quick brown fox " * 50, "今天的天气很好我们去公园散步" * 20, None]
    estimates = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").selectExpr(mixing.TOKENS).collect()]
    for text, n in zip(texts, estimates, strict=True):
        exact = len(text_encoder(tokenizer_file()).encode(text)) // 4 + 1
        assert exact / 2 <= n <= exact * 2
