"""Vectors, pages, token files, language-model scores and the whole pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripsift.llm import range_coder
from tripsift.llm.fm_index import suffix_order
from tripsift.llm.lm_scoring import _mean_pieces, _piece, score_documents, train_language_model, vocabulary_side
from tripsift.llm.main_text import extract_main_text, parse_page
from tripsift.llm.near_vectors import Hashing, near_vectors
from tripsift.llm.token_files import read_token_rows, to_token_rows, word_tokenizer


def test_vector_links_equal_all_pairs(spark):
    random_ = np.random.default_rng(0)
    centers = random_.normal(size=(30, 48))
    vectors = centers[random_.integers(0, 30, 600)] + random_.normal(scale=0.09, size=(600, 48))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 48, 0), (903, [float("nan")] + [1.0] * 47, 0), (904, rows[0][1], None), (905, [None] * 48, 0), (None, rows[0][1], 0)]
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), Hashing(block=40)).collect()
    found = {r.vec_id: r for r in found}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2)
    missing = sum(linked.sum(axis=1)) - 600 - sum(found[i].n_links for i in range(600))
    assert 0 <= missing <= 0.01 * linked.sum()
    part = np.arange(600)
    for _ in range(600):
        part = np.where(linked, part, 600).min(axis=1)
    assert np.mean([found[i].component_id == part[i] for i in range(600)]) > 0.99
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 906))
    assert (found[None].n_links, found[None].component_id, found[None].kept) == (0, None, True)


PAGE = """<html><head><title>Site</title><style>p{{}}</style></head><body><header><h1>Site name</h1></header>
<nav><a href="/a>b">Menu</a></nav><div class="cookie-notice">We use cookies</div>
<div class="post-{n} entry"><header><h2>Title &amp; more</h2><p>By somebody</p></header><p>Paragraph {n},
  <a href=x>linked</a> words<br>here.<p>a &lt; b<ul><li>item</ul><script>if (a < b) "</p>"</script>
<section id="comments"><p>{comment}</p></section></div><aside>More</aside><footer>&copy;</footer></body></html>"""


def test_main_text_without_surroundings(spark):
    # Invented pages of one host; reader comments are longer than the article.
    pages = [(i, f"http://Host.example/{i}", PAGE.format(n=i, comment="Reader says. " * 50), "x") for i in range(5)]
    pages += [(10, None, None, "x"), (11, "nonsense", "plain text", "x"), (12, "http://host.example/", "<!-- open", None)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, host string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[3] == "Title & more\nParagraph 3, linked words here.\na < b\nitem"
    assert (texts[10], texts[11], texts[12]) == ("", "plain text", "")
    assert found.columns == ["page_id", "url", "host", "text"]


def main_text(source: str) -> str:
    page = parse_page(source)
    return "\n".join(page.blocks[i][1] for i in page.places()[page.article()[0]])


@pytest.mark.parametrize(
    "frame",
    [
        '<body class="single-post has-sidebar">{}</body>',
        '<body><div class="no-sidebar">{}</div></body>',
        '<body><form id="aspnetForm">{}</form></body>',
        '<body><div class="comments-open">{}</div></body>',
        '<body><main class="search-page">{}</main></body>',
    ],
)
def test_frames_around_the_page_are_not_outside_the_article(frame):
    # An invented page with reader comments longer than the article.
    page = """<nav>Site</nav><div class="sidebar">Other things</div><div class="text"><p>The article itself.</p></div>
        <div id="comments"><p>{}</p></div><form>Search here</form>"""
    assert main_text(frame.format(page.format("Reader says. " * 50))) == "The article itself."


def test_damaged_and_long_tags():
    # Invented pages: one cut off inside a tag, one with a very long attribute, and stray or missing quotes.
    attributes = " ".join(f"data-{i}=\"x'{i}\"" for i in range(20_000))
    assert main_text(f"<article><p>Text.</p><p {attributes}") == "Text."
    assert main_text(f'<article><p>Text.</p><p {attributes} title="open') == "Text."
    assert main_text(f'<article><p title="{"a > b " * 10_000}">Text.</p></article>') == "Text."
    assert main_text("<article><p title=it's>One</p><p title = 'a>b' hidden>isn't</p></article>") == "One\nisn't"
    assert main_text('<article><p title="open>One</p><p>Two</p></article>') == "One\nTwo"


def test_sections_of_an_article_stay():
    # An invented paper whose sections have names that elsewhere mark surroundings.
    section = '<section class="related-work"><h2>Related work</h2><p>Others did this.</p></section>'
    alert = '<div class="alert">Handle with care.</div>'
    links = '<div class="related"><a href="/1">Read this next</a> <a href="/2">And this</a></div>'
    text = "<p>We do that.</p><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p>"
    kept = "We do that.\nSo x=1."
    assert main_text(f"<body><article>{text}{section}{alert}{links}</article></body>") == f"{kept}\nRelated work\nOthers did this.\nHandle with care."
    assert main_text(f"<body>{section}{alert}<article>{text}</article>{links}</body>") == kept


def test_long_surroundings_beside_a_short_article_are_outside():
    for name in ("ad", "widget"):
        assert main_text(f'<body><div class="{name}">{"Something else. " * 20}</div><article><p>Short.</p></article></body>') == "Short."


def test_titles_leads_and_second_sections_stay(spark):
    # Invented pages of one host; the last one has a second section.
    page = """<body><main>{}<h1>Title</h1><p>Lead</p><div class="body"><p>{}</p></div>{}</main><div>Unmarked links</div></body>"""
    body, second = "The text. " * 20, "<section><p>" + "Section two. " * 14 + "</p></section>"
    articles = [page.replace("main", tag) for tag in ("main", "article", "article", "article")]
    rows = [(i, f"http://host.example/{i}", x.format("", body, second * (i == 3))) for i, x in enumerate(articles)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = f"Title\nLead\n{body.strip()}"
    assert texts == {0: whole, 1: whole, 2: whole, 3: f"{whole}\n{('Section two. ' * 14).strip()}"}


def test_every_template_of_a_host_has_votes(spark):
    # Invented pages in twelve templates; the first page of each has long comments that nothing marks as such.
    page = """<body><div class="{}"><p>{}</p></div><div class="below"><p>{}</p></div></body>"""
    rows = []
    for template in "abcdefghijkl":
        for i in range(4):
            source = page.format(template, "An article. " * (3 if i == 0 else 30), "Reader says. " * (20 if i == 0 else 1))
            rows.append((i, f"http://host.example/{template}", source))
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 0").collect()
    assert [r.text for r in found] == [("An article. " * 3).strip()] * 12


@pytest.mark.parametrize("size", [0, 1, range_coder.BLOCK, 3 * range_coder.BLOCK + 5])
def test_range_coder_round_trip(size):
    random_ = np.random.default_rng(size)
    for ids in (np.zeros(size, int), random_.integers(0, range_coder.MAX_ID, size), random_.zipf(1.3, size) % 49_408):
        codes = range_coder.encode(ids)
        assert (range_coder.decode(codes, size) == ids).all()
    if size > 1:
        # Deliberately damaged, first in the table of common ids and then in a block.
        for i in range(2):
            damaged = codes[i][:40] + bytes([codes[i][40] ^ 1]) + codes[i][41:]
            with pytest.raises(ValueError, match="damaged"):
                range_coder.decode([*codes[:i], damaged, *codes[i + 1 :]], size)


def test_token_files_hold_the_tokenizers_ids(spark):
    texts = ["Hello world's end", None, "", "É é́ <|endoftext|> \0 x y", "don't   stop\n\n123", "word " * 9000, "Hello"]
    # Case matters to the tokenizer in its own marks only.
    texts += ["HELLO hello É É", "<|ENDOFTEXT|> Hello"]
    rows = [(9 - i, text) for i, text in enumerate(texts)] + [(None, "lost")]
    written = to_token_rows(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for doc_id, text in sorted((-1 if i is None else i, text or "") for i, text in rows):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_rows(written).collect())) == expected
    assert read_token_rows(to_token_rows(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_prose_scores_above_shuffled_prose(spark):
    pick = random.Random(0)
    follows = {i: pick.sample(range(60), 3) for i in range(60)}

    def text() -> list[str]:
        words = [0]
        for _ in range(300):
            words.append(pick.choice(follows[words[-1]]))
        return [f"w{word}" for word in words]

    docs = spark.createDataFrame([(i, " ".join(text())) for i in range(400)], "doc_id long, text string").coalesce(2)
    model = train_language_model(docs)
    held_out = [text() for _ in range(30)]
    rows = [(i, " ".join(words)) for i, words in enumerate(held_out)]
    rows += [(100 + i, " ".join(pick.sample(words, len(words)))) for i, words in enumerate(held_out)]
    scores = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows + [(500, None), (501, "!")], docs.schema), model).collect()}
    assert sum(scores[i].log_likelihood > scores[100 + i].log_likelihood for i in range(30)) >= 29
    assert all((scores[i].n_words, scores[i].log_likelihood, scores[i].mean_log_likelihood) == (0, 0.0, None) for i in (500, 501))
    empty = docs.limit(0)
    assert score_documents(empty, train_language_model(empty)).count() == 0


def test_unseen_words_score_below_rare_and_common_ones(spark):
    # Invented words, most of them too rare for the vocabulary.
    pick = random.Random(1)
    words, weights = [f"w{i}" for i in range(6000)], [1 / (i + 5) for i in range(6000)]
    corpus = [(i, " ".join(pick.choices(words, weights, k=300))) for i in range(200)]
    docs = spark.createDataFrame([*corpus, (200, "twice twice once")], "doc_id long, text string")
    model = train_language_model(docs)
    rows = [(i, " ".join(pick.choices(words, weights, k=100))) for i in range(20)]
    rows += [(100 + i, " ".join(f"junk{pick.random()}" for _ in range(50))) for i in range(20)]
    rows += [(None, "twice"), (None, "once"), (None, "never")]
    found = score_documents(spark.createDataFrame(rows, docs.schema), model).collect()
    scores = {r.doc_id: r.mean_log_likelihood for r in found}
    assert max(scores[100 + i] for i in range(20)) < min(scores[i] for i in range(20))
    never, once, twice = sorted(r.log_likelihood for r in found if r.doc_id is None)
    assert (once - never, twice - never) == pytest.approx((np.log(2), np.log(3)))
    assert vocabulary_side(10**9) > vocabulary_side(10**8) > vocabulary_side(10**6)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_dir):
    import corpus_pipeline

    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns, name
    tokens = corpus_pipeline.run(spark, tables)
    assert tokens.agg(F.sum("n_docs")).first()[0] == docs.count()


def test_networks_are_averaged_piece_by_piece():
    sent = [_piece(0, 1, np.array([1.0, 2.0])), _piece(0, 3, np.array([5.0, 2.0])), _piece(1, 1, np.array([7.0]))]
    found = [row for batch in _mean_pieces(iter(sent)) for row in batch.to_pylist()]
    assert [(row["piece"], row["seen"], np.frombuffer(row["data"], np.float32).tolist()) for row in found] == [(0, 4, [4.0, 2.0]), (1, 1, [7.0])]


@pytest.mark.parametrize("size, symbols", [(1, 2), (5, 2), (40, 3), (300, 2), (300, 9)])
def test_suffix_order_equals_sorting_all_suffixes(size, symbols):
    text = np.random.default_rng(size).integers(0, symbols, size)
    text[-1] = 0
    # Every 0 is smaller than later ones, and than all other symbols.
    keys = [(symbol, place if symbol == 0 else 0) for place, symbol in enumerate(text.tolist())]
    assert suffix_order(text).tolist() == sorted(range(size), key=lambda start: keys[start:])


def test_tokenizer_starts_no_threads_unless_told_to(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    word_tokenizer(path)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "true"
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    word_tokenizer(path)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
