"""Extraction of main text: hand-written pages, and accuracy on made-up pages it was not trained on."""

from __future__ import annotations

import time

from jobfeed.llm import html_blocks, labelled_pages, main_text

PAGE = """<!DOCTYPE html><html><head><title>A title</title><style>p{}</style><script>var x="</p><p>no</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a></li><li><a href='/a>b'>News &gt; all</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies on this site. Please accept them.</div>
<article><h1>Caf&eacute; &amp;\n  more</h1><p>First <b>bold<br>line</b> of&nbsp;it.<p>A second one, left open.
<div class="ad">Buy this now. It is cheap.</div></article>
<section id="comments"><h3>Comments</h3><p>I liked reading this a lot.</p></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; 2024 The site.</footer></body></html>"""


def test_main_text_of_a_page_with_everything_around_it(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav><a href=x>Home</a></nav>", "x"), (1, PAGE, "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = [r.text for r in main_text.extract_main_text(df).orderBy("page_id").collect()]
    assert found[0] == found[1] == "Café & more\nFirst bold line of it.\nA second one, left open."
    assert found[2:] == ["", "", ""]
    assert main_text.extract_main_text(df.limit(0)).count() == 0


def test_main_text_of_pages_not_trained_on():
    model, right, total = main_text.trained_model(), 0, 0
    for html, main in labelled_pages.labelled_pages(200, seed=77):
        right += main_text.main_text(html, model) == "\n".join(main)
        total += 1
    assert right >= 0.9 * total


def test_blocks_of_broken_markup():
    texts = lambda html: [b.text for b in html_blocks.leaf_blocks(html)]
    assert texts("a < b and <p class=\"x>y\">c</p") == ["a < b and", "c"]
    assert texts("<p>a<script>never closed <p>b") == ["a"]
    assert texts("<!-- never closed <p>b") == []
    assert texts("x" * 10**6 + "<" * 1000) == ["x" * 10**6 + "<" * 1000]
    assert len(texts("<div>a" * 3000)) == 3000


def test_deeply_nested_pages_take_time_in_proportion_to_their_size():
    model = main_text.trained_model()
    page = lambda depth: "".join(f"<div class='{'abcdefghij'[i % 10]}{chr(97 + i // 10 % 26) * (i // 260 + 1)}'>Text {i}.</p>" for i in range(depth))

    def seconds(depth: int) -> float:
        html, start = page(depth), time.process_time()
        main_text.main_text(html, model)
        return time.process_time() - start

    seconds(500)
    assert seconds(16000) < 20 * max(seconds(2000), 0.01)


def test_formulas_are_read_within_their_block():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding='x'>E = m</annotation></semantics></math>"
    blocks = html_blocks.leaf_blocks(f"<p>Here {formula} holds.<p>An empty one:<math/> none")
    assert [b.text for b in blocks] == ["Here E=m holds.", "An empty one: none"]
