from __future__ import annotations

import pytest

from plandelta.llm.extraction import extract_text, main_text

# made-up pages
BODY = "The harbour froze early that year, and the ferries, old as they were, stayed in port until spring. " * 3
PAGES = {
    "plain": (f"<html><body><nav><a href=/>Home</a></nav><article><h1>Ice &amp; fog</h1><p>{BODY}<p>Second,\n  part.</article></body></html>",
              f"Ice & fog {BODY.strip()} Second, part."),
    "furniture": (f"""<div id="page"><div class="site-header">Daily Paper</div><div class="story"><h2>Title</h2><p>{BODY}</p><div class="ad-box ad">Buy!</div>
<p>More <a href=x>linked</a> words, here.</p><form><p>Sign up now, please, today</p></form></div><div class="sidebar"><p>Top stories, news, more</p></div>
<section id="comments"><p>{BODY}</p><p>{BODY}</p></section><footer>About</footer></div>""",
                  f"Title {BODY.strip()} More linked words, here."),
    "siblings": (f"<body><h1>Head</h1><p>{BODY}</p><ul><li>one</li><li>two</li></ul><pre>a\n b</pre></body>", f"Head {BODY.strip()} one two a b"),
    "short sections": (f"<body><article><section><p>It began early.</p></section><section>{f'<p>{BODY}</p>' * 10}</section><section><p>It ended late.</p></section></article></body>",
                       " ".join(["It began early.", *[BODY.strip()] * 10, "It ended late."])),
    "short parts": (f"<div><div><p>It began early.</p></div><div>{f'<p>{BODY}</p>' * 10}</div><div><a href=x>More stories</a></div></div>",
                    " ".join(["It began early.", *[BODY.strip()] * 10])),
    "layout names": (f'<div class="content has-sidebar"><p>{BODY}</p><div class="sidebar"><p>Top stories</p></div></div>', BODY.strip()),
    "no sidebar": (f'<div class="no-sidebar"><p>{BODY}</p></div>', BODY.strip()),
    "wrapper": (f'<div class="sidebar-right"><p>{BODY}</p></div><footer>About</footer>', BODY.strip()),
    "wrapper beside remarks": (f'<h1>Ice</h1><div class="widget"><p>{BODY}</p></div><div class="comments"><p>{BODY * 3}</p></div><div class="sidebar"><p>Top stories</p></div>', f"Ice {BODY.strip()}"),
    "bare text": (f"<div>It began <a href=x>early</a>.<div><p>{BODY}</p></div></div>", f"It began early. {BODY.strip()}"),
    "form around the page": (f'<form id="page"><h1>Ice</h1><p>{BODY}</p><form class="search"><p>Find</p></form><div class="comments"><p>{BODY}</p></div></form>', f"Ice {BODY.strip()}"),
    "advert longer than the article": (f'<body><div class="ad"><p>{BODY}</p></div><p>A short note.</p></body>', "A short note."),
    "marks of office programs": ("<p>a</p><![foo[bar]]><p>b</p><![if !IE]><p>c</p><![endif]><![CDATA[x]]><p>d</p>", "a b c d"),
    "unfinished mark": ("<p>a</p><![ x", "a"),
    "scripts": ("<script>var a='<p>no</p>';</script><style>p{}</style><p>Only&nbsp;this &#8212; &eacute;</p><!-- gone -->", "Only this — é"),
    "unclosed": (f"<div><p><b>{BODY}<br>next</i></div></div></span>", f"{BODY.strip()} next"),
    "bare": ("just   text", "just text"),
    "menu only": ("<nav><a href=a>A</a></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "deep": ("<div>" * 20_000 + f"<p>{BODY}</p>", BODY.strip()),
    "long": (f"<article>{'<p>word, word</p>' * 50_000}</article>", " ".join(["word, word"] * 50_000)),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert main_text(html) == want


def test_table(spark):
    rows = [(i, html, "old", 5) for i, (html, _) in enumerate(PAGES.values())]
    pages = spark.createDataFrame(rows + rows[:1], "page_id int, html string, text string, score int")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {i: want for i, (_, want) in enumerate(PAGES.values())}
    assert extract_text(pages.where("false")).count() == 0
