"""Language, toxicity, extraction, tokens and likelihood on small made-up rows."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm.extraction import extract_text, main_text
from almanac.llm.language import fit_languages, identify_languages
from almanac.llm.lattice import Pieces, Trie
from almanac.llm.likelihood import score_texts
from almanac.llm.token_counts import count_tokens
from almanac.llm.tokens import WordCoder, read_vocabulary
from almanac.llm.toxicity import fit_toxicity, score_toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = {"en": "the of and with that from this there where which".split(), "de": "der und nicht mit auch sich einer werden über schon".split()}


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(None, VOCABULARY)


def prose(language, seed, words=60):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS[language]) for _ in range(words))


def test_languages_are_told_apart_and_mixtures_found(spark):
    rows = [(i, prose(lang, i), lang) for i in range(40) for lang in ("en", "de")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, prose("en", 100)), (2, prose("de", 101)), (3, None), (4, ""), (5, "12 34 !"), (6, prose("en", 7) + " " + prose("de", 8)), (6, "the")]
    found = identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in found][:5] == ["en", "de", "und", "und", "und"]
    assert set(found[5].languages) == {"en", "de"} and len(found) == len(odd)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_model_without_rows(spark):
    model = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify_languages(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_toxic_documents_and_their_sentences(spark):
    # The insults are made up for this test.
    rows = [(i, prose("en", i) + (". you zorgish grumpf." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(200)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, prose("en", 900) + ". you there zorgish grumpf! the end", 5), (2, prose("en", 901), None), (3, None, 1), (4, "", 1)],
                                 "doc_id long, text string, score int")
    found = score_toxicity(docs.withColumnRenamed("score", "other"), model, keep=("doc_id", "other")).collect()
    assert [r.predicted for r in found] == [1, 0, 0, 0] and [r.other for r in found] == [5, None, 1, 1]
    assert found[0].sentences == ["you there zorgish grumpf"]
    many = spark.createDataFrame([(1, " ".join(f"you {i} zorgish grumpf. {prose('en', i, 9)}." for i in range(20)))], "doc_id long, text string")
    assert sorted(score_toxicity(many, model).first().sentences) == sorted(f"you {i} zorgish grumpf" for i in range(20))


def test_main_text_of_pages(spark):
    article = "<article><header><h1>A  title</h1></header><p>Long text &amp; more,<br>with <b>words</b>.<p>Short.</p></article>"
    page = ("<html><head><title>x</title><script>if (a<b) '</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='top-ad'>Buy</div>"
            f"{article}<section id=comments><p>A reader's long comment about this and that</p></section><footer>c</footer></body></html>")
    assert main_text(page) == "A title Long text & more, with words. Short."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("plain text") == "plain text"
    assert main_text("<![odd[ <p>kept text") == "kept text"
    rows = extract_text(spark.createDataFrame([(1, None, page), (2, "u", None)], "page_id long, url string, html string")).collect()
    assert [r.n_chars for r in rows] == [44, 0]


def test_main_text_is_chosen_by_its_ratio():
    story = [f"Paragraph {i} of the story, which goes on for long enough to count as prose and says something." for i in range(5)]
    text = "".join(f"<p>{x}</p>" for x in story)
    cards = "".join(f"<article><h3><a href=/{i}>Other story {i}</a></h3><a href=/{i}>Read more</a></article>" for i in range(6))
    assert main_text(f"<body><div>{text}</div><div>{cards}</div></body>") == " ".join(story)
    for name in ("has-sidebar", "sidebar-left"):
        page = f"<body><div class='{name}'><div>{text}</div><div class=sidebar><p>Some words about us</p></div></div></body>"
        assert main_text(page) == " ".join(story)
    menu = "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(9))
    assert main_text(f"<article>{text}<ul>{menu}</ul></article>") == " ".join(story)


def test_articles_keep_tables_and_sources_but_no_feedback():
    prose = "".join(f"<p>Part {i} tells at some length what the harbour looked like that morning, and why nobody had expected the boats.</p>"
                    for i in range(3))
    table = "<table><tr><td>1</td><td>22</td></tr><tr><td>333</td><td>4</td></tr><tr><td>55</td><td>66</td></tr></table>"
    sources = "<h2>Sources</h2><ul>" + "".join(f"<li><a href=x>Harbour log {i}</a></li>" for i in range(6)) + "</ul>"
    feedback = "<div class=user-feedback>" + "<p>I said so last year already, and nobody wanted to listen to me then.</p>" * 5 + "</div>"
    for page in (f"<article>{prose}{table}{sources}{feedback}</article>", f"<article>{prose}{table}{sources}</article>{feedback}"):
        text = main_text(f"<body><nav><a href=/>Home</a></nav>{page}</body>")
        assert text.startswith("Part 0") and text.endswith("boats. 1 22 333 4 55 66 Sources " + " ".join(f"Harbour log {i}" for i in range(6)))


def test_words_are_encoded_as_in_whole_texts(ranks):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chance = random.Random(3)
    parts = ["a", "b", " ", " ", "  ", "\n", "\t", ".", "'s", "é", " ", " ", "　", "1", "中", "😀", "\x85", "\x1c", "don't", "word"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 12))) for _ in range(3000)]
    found = WordCoder(ranks).encode([t.encode() for t in texts] + [None])
    assert [x.tolist() for x in found] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)] + [[]]


def brute(word, scores):
    total, best = [0.0], [(0.0, 0)]
    for j in range(1, len(word) + 1):
        ways = [(i, scores[word[i:j]]) for i in range(max(0, j - 16), j) if word[i:j] in scores]
        total.append(math.log(sum(math.exp(total[i] + s) for i, s in ways)))
        best.append(max((best[i][0] + s, best[i][1] - 1) for i, s in ways))
    return total[-1], -best[-1][1]


def test_lattice_against_brute_force(ranks):
    pieces = Pieces(ranks)
    scores = pieces.zipf()
    by_piece = dict(zip(pieces.pieces, scores))
    words = [b" the", b" therefore", b" th", b" unbelievable", "über".encode(), b" x\xff", b" " + b"ab" * 40]
    trie = Trie(words, pieces)
    expected = [brute(w, by_piece) for w in words]
    assert np.allclose(trie.log_probabilities(scores), [x for x, _ in expected])
    assert trie.best_counts(scores).tolist() == [n for _, n in expected]
    pieces_used = trie.expected_pieces(scores, np.ones(len(words)))
    assert np.isclose(sum(n * len(p) for n, p in zip(pieces_used, pieces.pieces)), sum(map(len, words)))


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "The the"), (2, None), (3, " \n"), (4, "x" * 5000), (1, "The the")], "doc_id long, text string")
    rows = count_tokens(docs, VOCABULARY).collect()
    assert [(r.n_words, r.n_tokens) for r in rows[:3]] == [(2, 2), (0, 0), (0, 2)]
    assert rows[3].n_words == 1 and 0 < rows[3].n_tokens <= 5000 and rows[4] == rows[0]


def test_tokens_cover_case_and_white_space(spark, ranks):
    texts = ["one two", "one\n\ntwo", "one two\n", "The responsibilities", "if x:\n        return"]
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY).collect()
    assert [r.n_tokens for r in rows] == [len(x) for x in WordCoder(ranks).encode([t.encode() for t in texts])]


def test_likelihood_counts_and_held_out_words(spark):
    rows = [(i, prose("en" if i % 2 else "de", i), "en" if i % 2 else "de") for i in range(60)] + [(100, None, None), (101, "neverseen the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in score_texts(docs, VOCABULARY, learn_from=F.col("doc_id") < 60, group="lang").collect()}
    assert len(found) == 62 and found[0].train_tokens == 60 * 61
    assert (found[100].n_tokens, found[101].n_tokens, found[101].n_known) == (1, 3, 2)
    counts = sum(r[1].split().count("the") for r in rows[:60])
    total = 60 * 61 + 20 + 1 + 1
    assert np.isclose(found[101].base_score, sum(math.log10((c + 1) / total) for c in (counts, 0, 60)))
    assert found[1].score > found[1].base_score  # the groups tell the languages apart
    assert all(math.isfinite(r.score) for r in found.values())
