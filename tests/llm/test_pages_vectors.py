import numpy as np
import pytest

from geofleet.llm import main_text, vector_join

LONG = "Some words of a long paragraph. " * 6 + "Its end."
PARAGRAPHS = f"<p>{LONG}</p>" * 3
SECTIONS = "".join(f"<section><h2>Part {i}</h2>{PARAGRAPHS}</section>" for i in range(3))
SECTION_LINES = [line for i in range(3) for line in (f"Part {i}", *[LONG] * 3)]

#: Made-up pages and the main text expected of them.
PAGES = [
    (
        '<html><body><nav><a href="/">Home</a></nav><header>Site</header><article><header><h1>A &amp; B</h1></header><p>First   part of\nit.'
        '<p>Second <b>bold</b> part &eacute;.<br>Next line.</p></article><aside>Side text that is long enough to be seen</aside><footer>End</footer></body></html>',
        "A & B\n\nFirst part of it.\n\nSecond bold part é. Next line.",
    ),
    (
        '<div id="main"><div class="menu top"><ul><li><a href="1">one</a><li><a href="2">two</a></ul></div><div class="post"><h2>Title</h2>'
        "<p>Long text of the post, with many words in it.</p><ul><li>first item<li>second item</ul><script>var a='</p><p>no';</script></div>"
        '<div class="comments"><p>A reader writes a long comment that must not be seen here, ever.</p></div></div>',
        "Title\n\nLong text of the post, with many words in it.\n\nfirst item\n\nsecond item",
    ),
    (f"<article><h1>Title</h1><p>By A.</p><div>{PARAGRAPHS}</div></article>", "\n\n".join(["Title", "By A.", *[LONG] * 3])),
    (f"<body><article><h1>Title</h1>{SECTIONS}<p>End.</p></article><div>Owner of the site</div></body>", "\n\n".join(["Title", *SECTION_LINES, "End."])),
    (f"<div>Some site</div><div><div><h1>Title</h1></div><div>{SECTIONS}</div></div>", "\n\n".join(["Title", *SECTION_LINES])),
    (f"<main><article>{PARAGRAPHS}</article><div><article>{PARAGRAPHS}</article></div></main>", "\n\n".join([LONG] * 6)),
    (f'<div class="content has-sidebar"><h1>Title</h1>{PARAGRAPHS}</div><div class="sidebar">Side</div>', "\n\n".join(["Title", *[LONG] * 3])),
    (f'<form action="/"><div class="menu">Menu</div><div>{PARAGRAPHS}</div></form>', "\n\n".join([LONG] * 3)),
    (f'<div class="widget"><article>{PARAGRAPHS}</article></div><aside>{PARAGRAPHS * 2}</aside>', "\n\n".join([LONG] * 3)),
    (f'<div>{PARAGRAPHS}</div><ol class="comments"><li><article>{PARAGRAPHS * 2}</article></ol>', "\n\n".join([LONG] * 3)),
    (f'<div class="banner"><main>{PARAGRAPHS}</main></div><footer>{PARAGRAPHS * 2}</footer>', "\n\n".join([LONG] * 3)),
    (f'<article><h1>T</h1>{PARAGRAPHS}<h2 id="cookies">Cookies</h2><p>Open the <span class="menu">File</span> menu.</p></article>', "\n\n".join(["T", *[LONG] * 3, "Cookies", "Open the File menu."])),
    (f'<article><h1>T</h1><section id="social"><h2>Social</h2>{PARAGRAPHS}</section><section id="comments">{PARAGRAPHS}</section></article>', "\n\n".join(["T", "Social", *[LONG] * 3])),
    (f'<article><p>By <a>A. Long Name</a></p>{PARAGRAPHS}<ul><li><a>Source 1</a><li><a>Source 2</a></ul></article>', "\n\n".join(["By A. Long Name", *[LONG] * 3, "Source 1", "Source 2"])),
    ("<article><h1>T</h1><p>Short.</p></article><div>Copyright 2024 Made-up Site. All rights reserved everywhere.</div>", "T\n\nShort."),
    ("<div><h1>T</h1><p>Short.</p></div><div>&copy; 2024 Made-up Site. All rights reserved everywhere.</div>", "T\n\nShort."),
    (f"{'<div>' * 20000}deep{'</p>' * 100000}{'<b>' * 20000}{'<hr>' * 20000}", "deep"),
    ("just text", "just text"),
    ("<p>unclosed <a href='x>'", "unclosed"),
    ("", ""),
    (None, ""),
    ("<script>only code</script>", ""),
    ("<!-- a comment <p>x</p> --><p>shown &lt;p&gt; 1 < 2</p>", "shown <p> 1 < 2"),
]


def test_main_text(spark):
    rows = [(i, f"u{i}", page, "own") for i, (page, _) in enumerate(PAGES)]
    out = main_text.extract_main_text(spark, spark.createDataFrame(rows, "page_id int, url string, html string, text string"))
    assert {r.page_id: r.text for r in out.collect()} == {i: text for i, (_, text) in enumerate(PAGES)}


def test_main_text_of_repeated_rows_and_none(spark):
    pages = spark.createDataFrame([(1, "u", "<p>text")] * 2 + [(None, None, None)], "page_id int, url string, html string")
    assert sorted(map(tuple, main_text.extract_main_text(spark, pages).collect()), key=str) == [(1, "u", "text")] * 2 + [(None, None, "")]
    assert main_text.extract_main_text(spark, pages.limit(0)).count() == 0


@pytest.mark.parametrize("block", [7, 1000])
def test_similar_vectors_against_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(12, 16))
    near = np.repeat(base, 12, 0) + draw.normal(size=(144, 16)) * np.tile(np.linspace(0, 0.25, 12), 12)[:, None]
    vectors = [*near.tolist(), *near[:30].tolist(), *draw.normal(size=(40, 16)).tolist()]
    rows = [(900 - i, v, i % 2, 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(i, v, 1, 1) for i, v in enumerate(odd)] + [(i + 10, vectors[0], None, 1) for i in range(2)]
    found = vector_join.similar_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies int"))
    ids, labels = np.array([r[0] for r in rows[: len(vectors)]]), np.array([r[2] for r in rows[: len(vectors)]])
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    root = ids.copy()
    for _ in ids:
        root = np.where(linked, root[None], 10**9).min(1)
    expected = {int(i): (int(n) - 1, int(r)) for i, n, r in zip(ids, linked.sum(1), root)}
    expected |= {i: (0, i) for i in [*range(len(odd)), 10, 11]}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
