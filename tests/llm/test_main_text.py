import random

import pytest

from tidemark.llm.main_text import extract_main_text, page_blocks

# Made-up pages of every kind that the tests need.
FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script><body>
<header>Site name</header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- note --><div class="ad">Buy this</div>
{0}<aside>More to read</aside><form>Your name <input></form><footer>&copy; all</footer></body></html>"""


def _texts(spark, pages):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    return {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()}


@pytest.mark.parametrize("html, text", [
    (FRAME.format("<article><header><h1>A &amp;&nbsp;B</h1></header><p>One\n  two<br>three<p><b>x</b>y &lt;p&gt;<ul><li>i<li>j</ul></article>"), "A & B\nOne two three\nxy <p>\ni\nj"),
    (FRAME.format("<main>Text <div class='comments'><article>I agree</article></div><script>no</script>goes on</main>"), "Text\ngoes on"),
    (FRAME.format("<div class='loads'>No article, <i>but</i> text</div>"), "No article, but text"),
    ("plain text &#233;", "plain text é"),
    (FRAME.format(""), ""), ("", ""), (None, ""), ("<p>open <b>ends", "open ends"), ("</div></p>a</article>", "a"),
])
def test_one_page(spark, html, text):
    assert _texts(spark, [(1, "http://h.example/x", html)]) == {1: text}


def test_a_notice_on_every_page_belongs_to_the_template(spark):
    pages = [(i, f"https://A.example/{i}", f"<body><div id=x>Read our rules</div><div id=y><p>Story {i}<p>Shared end {i % 2}</div></body>") for i in range(6)]
    pages += [(10 + i, f"http://b.example:80/{i}", "<body><div id=x>Read our rules</div></body>") for i in range(2)]
    want = {i: f"Story {i}\nShared end {i % 2}" for i in range(6)} | {10: "Read our rules", 11: "Read our rules"}
    assert _texts(spark, pages) == want


def test_repeated_articles_stay_whole(spark):
    pages = [(i, "http://copies.example/", FRAME.format("<article><p>The same<p>text</article>")) for i in range(20)]
    assert set(_texts(spark, pages).values()) == {"The same\ntext"}


def test_built_pages_give_back_their_paragraphs(spark):
    rng = random.Random(5)
    words = ["tide", "gull", "a<b", "R&D", "é", "日本"]
    escaped = lambda text: text.replace("&", "&amp;").replace("<", "&lt;")
    made = {i: [" ".join(rng.choices(words, k=rng.randrange(1, 2000 if i == 0 else 9))) for _ in range(rng.randrange(1, 6))] for i in range(60)}
    pages = [(i, f"http://h{i % 7}.example", FRAME.format("<article>" + "".join(f"<p>{escaped(p)}</p>" for p in ps) + "</article>")) for i, ps in made.items()]
    assert _texts(spark, pages) == {i: "\n".join(ps) for i, ps in made.items()}


def test_odd_rows_and_columns(spark):
    frame = spark.createDataFrame([(None, None, None, "t", 1), (None, None, None, "t", 1)], "page_id long, url string, html string, text string, host int")
    assert [(r["text"], r["host"]) for r in extract_main_text(frame).collect()] == [("", 1)] * 2
    assert extract_main_text(frame.limit(0)).count() == 0
    assert page_blocks("<nav><p>a</nav>b") == [("", "b")]
