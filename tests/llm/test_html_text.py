"""Main text of small made-up pages."""

from __future__ import annotations

import random

import pytest

from pagewatch.llm.html_text import _in_order, densest, main_text, main_text_column, parse

BODY = "A sentence of the article that is long enough to count. " * 3
TEXT = BODY.strip()
FRAME = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head><body>'
    '<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a><li><a href="/b">More</a></ul></nav><!-- <p>no</p> -->'
    '<div class="ad">Buy this now, it is a long advert with many words in it.</div>{}'
    '<div id="comments"><p>First! A reader wrote a long comment about the article here.</p></div>'
    "<footer>&copy; site</footer></body></html>"
)

CASES = {
    "article": ("<article><h1>Head</h1><p>%s</p><p>x &lt;y&gt; &amp;amp; z</p></article>" % BODY, f"Head\n\n{TEXT}\n\nx <y> &amp; z"),
    "unclosed": ("<article><h1>Head</h1><p><b>One two.<br><p>%s" % BODY + "</article>", f"Head\n\nOne two.\n\n{TEXT}"),
    "no article": ("<div><h1>Head</h1><div><p>%s</p></div><p>End.</p></div>" % BODY, f"Head\n\n{TEXT}\n\nEnd."),
    "short article": ("<main><p>Hi <i>the</i>re\n\t you<br>all</p></main>", "Hi there you all"),
    "form inside": ("<article><p>%s</p><form><p>Name</p><input></form><aside>Side</aside><p>End</p></article>" % BODY, f"{TEXT}\n\nEnd"),
    "lists and tables": ("<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f</article>", "a\n\nb\n\nc\n\nd\n\ne\n\nf"),
    "text with signs": ("<article><p>1 < 2 and 3 > 2 & so</p></article>", "1 < 2 and 3 > 2 & so"),
    "attributes": ("<article><p title=\"a > b\" class='x'>ok</p></article>", "ok"),
}


@pytest.mark.parametrize("name", CASES)
def test_article_text(name):
    markup, expected = CASES[name]
    assert main_text(FRAME.format(markup)) == expected


@pytest.mark.parametrize("frame", [
    '<div style="overflow: hidden">{}</div>', '<div title="a hidden gem" data-x=\'class="ad"\'>{}</div>', '<div class="content has-sidebar">{}</div>',
    '<div class="no-sidebar">{}</div>', '<div class="post comments-open">{}</div>', '<form action="/"><div id="page-header-menu">{}</div></form>',
])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<main><div>{}</div></main>", "<div>{}</div>"])
def test_frames_around_the_article_are_kept(frame, article):
    text = f"<h1>Head</h1><p>{BODY}</p><p>End.</p>"
    for page in (frame.format(article.format(text)), article.format(frame.format(text))):
        assert main_text(FRAME.format(page)) == f"Head\n\n{TEXT}\n\nEnd."


UNNAMED = (
    "<div><h3>More</h3><p>A short teaser of another page.</p></div>", '<ul><li><a href="/a">Menu</a><li><a href="/b">More</a></ul>',
    "<div><div><b>Ann</b><p>I liked reading this a lot!</p></div><div><b>Bo</b><p>Me too.</p></div></div>",
)


@pytest.mark.parametrize("page", [
    "<body>{0}{1}{2}{3}</body>", "<body><div>{0}<div>{1}</div>{2}{3}</div></body>", "<body><div>{0}{2}</div><div><div>{1}</div>{3}</div></body>",
    "<body><table><tr><td>{0}</td><td>{1}</td><td>{2}{3}</td></tr></table></body>", "{0}<div>{1}</div>{2}{3}",
])
def test_boilerplate_without_class_or_id_is_left_out(page):
    article = f"<h1>Head</h1><p>{BODY}</p><p>Short.</p><div><h2>Part</h2><p>{BODY}</p></div><ul><li>One<li>Two</ul><p>End.</p>"
    first, *others = UNNAMED
    assert main_text(page.format(first, article, *others)) == f"Head\n\n{TEXT}\n\nShort.\n\nPart\n\n{TEXT}\n\nOne\n\nTwo\n\nEnd."


def test_long_comments_are_no_frame():
    comments = '<section id="comments">' + f"<article><p>{BODY}</p></article>" * 5 + "</section>"
    assert main_text(f"<article><p>Short text.</p>{comments}</article>") == "Short text."
    assert main_text(f"<main><article><p>Short text.</p></article>{comments}</main>") == "Short text."


@pytest.mark.parametrize("page,expected", [
    (None, ""), ("", ""), ("   ", ""), ("plain text", "plain text"), ("<p>a<p>b", "a\n\nb"), ("<", "<"), ("<p", ""),
    ("<script>x", ""), ("<a href='x'>only a link</a>", "only a link"), ("</p></div>x", "x"), ("<!-- open", ""),
    ("<article><p>cut off in the middle of a wo", "cut off in the middle of a wo"), ("<p title=\"open>x</p>", "\"open>x"),
])
def test_odd_pages(page, expected):
    assert main_text(page) == expected


def test_long_and_deep_pages():
    assert main_text("<div>" * 30_000 + "x" + "</div>" * 10) == "x"
    assert len(main_text("<article>" + "<p>word word</p>" * 50_000 + "</article>")) == 50_000 * 11 - 2
    assert main_text("<p " + "a='" * 50_000) is not None


def test_column(spark):
    df = spark.createDataFrame([(1, "<p>a</p>"), (2, None)], "page_id long, html string")
    assert [r.t for r in df.select(main_text_column(df.html).alias("t")).collect()] == ["a", ""]
    assert df.limit(0).select(main_text_column(df.html)).count() == 0


LINKS = '<ul><li><a href="/a">One of our other stories</a><li><a href="/b">Another one that you may like</a></ul>'
SECTION = '<div><p>"Well?"</p><p>"No."</p></div>'


@pytest.mark.parametrize("page,expected", [
    (f"<div><header><h1>Head</h1></header><p>{BODY}</p><p>{BODY}</p></div>", f"Head\n\n{TEXT}\n\n{TEXT}"),
    (f"<div><header><h1>Head</h1></header><div><p>{BODY}</p><p>{BODY}</p></div></div>", f"Head\n\n{TEXT}\n\n{TEXT}"),
    (f'<article><h1 class="page-header">Head</h1><p>{BODY}</p></article>', f"Head\n\n{TEXT}"),
    (f'<article><p>{BODY}</p><p class="share-price">It rose.</p></article>', f"{TEXT}\n\nIt rose."),
    (f"<div><p>{BODY}</p>{SECTION}<p>{BODY}</p></div>", f'{TEXT}\n\n"Well?"\n\n"No."\n\n{TEXT}'),
    (f"<div><div><p>{BODY}</p></div>{SECTION}<div><p>{BODY}</p></div></div>", f'{TEXT}\n\n"Well?"\n\n"No."\n\n{TEXT}'),
    (f"<main><div><h1>Head</h1><p>{BODY}</p></div>{LINKS}</main>", f"Head\n\n{TEXT}"),
    (f"<main><h1>Head</h1><p>{BODY}</p><p>{BODY}</p>{LINKS}</main>", f"Head\n\n{TEXT}\n\n{TEXT}"),
])
def test_all_of_the_article_and_nothing_else(page, expected):
    assert main_text(FRAME.format(page)) == expected


def plain_density(node):
    """(characters outside links, tags, sum of the children's densities), with nothing remembered between nodes."""
    inner = [p for p in node.parts if not isinstance(p, str) and not p.dropped]
    own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
    found = [plain_density(x) for x in inner]
    chars = 0 if node.name == "a" else own + sum(c for c, _, _ in found)
    return chars, 1 + sum(t for _, t, _ in found), own + sum(c / t for c, t, _ in found)


def test_the_main_text_has_the_largest_sum_of_densities():
    rng = random.Random(1)

    def markup(depth):
        tag = rng.choice(["div", "p", "b", "a", "section", "ul"]) if depth else "p"
        inner = "".join(markup(depth - 1) if rng.random() < 0.6 else "word " * rng.randrange(20) for _ in range(3)) if depth else "text " * rng.randrange(30)
        return f"<{tag}>{inner}</{tag}>"

    for _ in range(100):
        nodes = _in_order(parse(f"<body>{markup(4)}{markup(4)}</body>"))
        sums = [plain_density(node)[2] for node in nodes]
        assert densest(nodes).total == pytest.approx(max(sums))
