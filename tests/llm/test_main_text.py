"""Main text of pages built by the tests from invented parts, in layouts with and without telling names."""

from __future__ import annotations

import pytest

from retailstar.llm.main_text import extract_main_text, main_text

TITLE = "A quiet harbour town finds its boats again"
PARAGRAPHS = [
    "The harbour of the old town lay empty for most of the winter, and nobody could say where the boats had gone or who had taken them.",
    "Short one.",
    "In spring a fisherman found all of them in a bay behind the cliffs, tied to each other in a long row and freshly painted in blue.",
    "Since then people walk there on Sundays, and the mayor has promised a bench, a lamp and, if money allows, a small café.",
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
BODY = f"<h1>{TITLE}</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Weather", "Sport", "Contact us today"))
REMARK = "I was there last week with my family, and I can tell you that the boats are really as blue as the article says they are."
COMMENTS = f'<div class="comment"><p>{REMARK}</p></div><div class="comment"><p>{REMARK}</p></div>'

# Made up: pages in common layouts, all with the same article.
LAYOUTS = {
    "elements": f"<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style></head><body><nav><ul>{LINKS}</ul></nav><header>Town paper</header>"
    f"<article>{BODY}</article><aside><p>{REMARK}</p></aside><footer>&copy; 2024 Town paper</footer></body></html>",
    "classes": f'<body><div id="header"><p>Town paper</p></div><div class="menu"><ul>{LINKS}</ul></div><div id="cookie-notice"><p>We use cookies. {REMARK}</p></div>'
    f'<div class="content with-sidebar">{BODY}</div><div class="sidebar"><p>{REMARK}</p></div><div id="comments">{COMMENTS}</div><div class="site-footer">All rights reserved</div></body>',
    "unnamed": f"<body><div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul></div></body>",
    "unclosed": f"<body><nav><ul>{LINKS}<article><h1>{TITLE}" + "".join(f"<p><b>{p}<br>" for p in PARAGRAPHS) + f"</article><footer>{REMARK}",
    "comments_inside": f'<main><header><h1>{TITLE}</h1></header>{BODY.split("</h1>")[1]}<section class="comments">{COMMENTS}</section></main>',
    "comments_as_articles": f'<article>{BODY}</article><div class="comments"><article>{REMARK}</article><article>{REMARK}</article></div>',
    "comments_by_heading": f"<body><div>{BODY}<div><h3>12 Comments</h3><p>{REMARK}</p><p>{REMARK}</p></div></div></body>",
    "advert_within": f'<article>{BODY.replace("<p>Short", "<div class=ad-box><p>" + REMARK + "</p></div><p>Short")}<form><p>{REMARK}</p><input></form></article>',
    "table": f"<table><tr><td><ul>{LINKS}</ul></td><td>{BODY}</td></tr></table>",
    "notice_paragraph": f"<article><p class=notice>{REMARK}{BODY}</article>",
    "script_text": f"<article>{BODY}<script>var t = '<p>no</p>';</script><!-- <p>no</p> --></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_found_in(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_references_and_white_space():
    assert main_text("<article><p> a&amp;b\n\t &lt;i&gt;  <i>c</i>d &#233;<br>e</p><div> </div><p>&nbsp;f&nbsp;</p></article>") == "a&b <i> cd é e\nf"


def test_odd_pages(spark):
    long_text = "word " * 400_000
    # Made up: nothing, plain text, broken markup, only a menu, a very long page.
    pages = {
        None: "",
        "": "",
        "just text & more": "just text & more",
        "<p>a <b>b": "a b",
        "<![if IE]><p>a</p><![endif]><![CDATA[x]]><!foo><?php 1 ?>": "a",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        "<div class='ad'>only this</div>": "only this",
        "</div></div></article><p>stray</p>": "stray",
        "<div>" * 3000 + "deep": "deep",
        f"<article><p>{long_text}</p></article>": long_text.strip(),
        "<script>never closed": "",
    }
    rows = [(i if i else None, None, html, "x") for i, html in enumerate(pages)]
    df = spark.createDataFrame([*rows, rows[2]], "page_id long, url string, html string, text string").repartition(2)
    found = sorted((r.id or 0, r.text) for r in extract_main_text(df).collect())
    assert found == sorted([*enumerate(pages.values()), (2, pages["just text & more"])])
    assert extract_main_text(df.where("false")).count() == 0
