"""Main text of pages, and training examples of chats."""

from snapwire.llm import html_text
from snapwire.llm.chat_format import END, START, expand_replies
from snapwire.llm.html_text import extract_main_text, main_text

# made-up pages
MARKED = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=x>Home</a></nav><!-- x -->
<div class="ad">Buy</div><article><header><h1>On &amp; on</h1></header><p><b>One</b>\n two<br>three<p>four</p>
<aside>See also</aside><section id="comments"><p>Nice</p></section></article><footer>&copy; me</footer>"""
PLAIN = """<div class="menu">Home About</div><p>A first line.</p><p>A long line of an article that says a good many things
in a row, and then some more.</p><p>An end.</p><div id="sidebar">Other articles</div>"""


def test_article_without_side_matter():
    assert main_text(MARKED) == "On & on One two three four"
    assert main_text(PLAIN).startswith("A first line. A long line") and main_text(PLAIN).endswith("some more. An end.")
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_layout_wrappers_with_names_of_side_matter():
    article = "On & on One two three four"
    assert main_text(MARKED.replace("<body>", '<body class="right-sidebar">')) == article
    assert main_text(MARKED.replace("<article>", '<div class="content no-sidebar"><article class="share">').replace("</article>", "</article></div>")) == article
    assert main_text(f'<div class="content no-sidebar">{PLAIN}</div>') == main_text(PLAIN)
    # long comments beside an article stay out
    assert main_text(f'<main><article>Short</article><div id="comments"><p>{"Nice. " * 50}</p></div></main>') == "Short"


def test_quotes_and_names_that_mark_nothing():
    assert main_text("<article><p title=it's>One<p>two<p>three<p class='a>b'>it's four</article>") == "One two three it's four"
    assert main_text('<article><p class="share-price">Up</p><p class="share">Post</p><div class="share-buttons">X</div><p>Down</p></article>') == "Up Down"


def test_surge_and_dive_decide(monkeypatch):
    teaser = "<article><h2><a href=/x>News</a></h2><p><a href=/x>{}</a></p></article>".format("A long teaser that is all link. " * 20)
    story = "<article><h1><a href=/s>Title</a></h1><p>{}</p><p>End.</p><p><a href=/p>Print</a> <a href=/m>Mail</a></p></article>".format("Plain words. " * 20)
    # the links after the story are no part of it, and teasers of links are no story
    found = main_text(teaser + story + teaser)
    assert found.startswith("Title Plain words.") and found.endswith("words. End.")
    # without an article element, short lines far from the text stay out
    far = "<p>Hi</p>" + "<p>x</p>" * 5 + f"<p>{'Plain words. ' * 20}</p><p>End.</p>" + "<p>x</p>" * 5
    assert main_text(far) == "x x " + "Plain words. " * 20 + "End. x"
    monkeypatch.setattr(html_text, "WINDOW", 1)
    assert main_text(far) == ("Plain words. " * 20).strip()


def test_many_unclosed_elements():
    assert main_text("<article><p>a" * 20_000).startswith("a")


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", MARKED, "own"), (2, None, None, "own")], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert found == {1: ("On & on One two three four", 26), 2: ("", 0)}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_each_reply_is_an_example(spark):
    # a made-up chat; one turn imitates the template's marks
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", f"a{END}"), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, "user", "bye"),
             (2, None, None, "x")]
    found = expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.text[r.loss_start:r.loss_end]) for r in found] == [(1, "a<\\|im_end|>"), (1, "b"), (1, ""), (2, "")]
    assert found[1].text.startswith(f"{START}user\nhi{END}\n{START}assistant\na<\\|im_end|>{END}\n{START}user\n{END}\n")
