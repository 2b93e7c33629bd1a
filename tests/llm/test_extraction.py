"""Tests for article extraction on synthetic pages with different layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.extraction import extract_articles, extract_main_text
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, barns and lanes were under water."
SECOND_PARAGRAPH = "Nobody was hurt, the council said. Repairs, however, will take until spring, at the least."
SIDEBAR_TEXT = "Sign up today, and never miss a story."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>After</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Roads<li>Rail</ul><p>End."
ARTICLE = f"Flood {FIRST_PARAGRAPH} After {SECOND_PARAGRAPH} Roads Rail End."
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News, views and more.</a></ul>"
REPLY = "I was there, and it was worse than this says, believe me. The council, as ever, slept!"
REPLIES = f"<p>{REPLY}</p>" * 6
HEADLINE = "<h1>Flood</h1>"
BODY_WITHOUT_HEADLINE = BODY.removeprefix(HEADLINE)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<aside><p>{SIDEBAR_TEXT}</p></aside></main><footer>{SIDEBAR_TEXT}</footer>",
    "named": f"<div id=cookieNotice>{SIDEBAR_TEXT}</div><div class=post>{BODY}</div>"
    f"<div id=comments>{f'<div class=c><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p></div>' * 30}</div>",
    "nameless": f"<div>{MENU}</div><div><div>{BODY}</div><div><p>{SIDEBAR_TEXT}</p></div></div>"
    f"<div>{SIDEBAR_TEXT}</div>",
    "meaningless names": f"<div class=x1>{SIDEBAR_TEXT}</div><div class=q7>{BODY}</div><p class=z>{SIDEBAR_TEXT}",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{SIDEBAR_TEXT}</table>",
    "flat": f"<div>{SIDEBAR_TEXT}</div>{BODY}<div class=k>{SIDEBAR_TEXT}</div>",
    "wrapped in a form": f"<form><div class=has-sidebar><div>{BODY}</div></div></form>",
    "interrupted": f"<article>{BODY}<div class='ad slot'>{SIDEBAR_TEXT}</div><div>{MENU}</div>"
    f"<form><label>{SIDEBAR_TEXT}</label></form><p hidden>{SIDEBAR_TEXT}</p><span class=ad>{SIDEBAR_TEXT}</span></article>",
    "teasers": f"<div><article>{BODY}</article><article><p>{SIDEBAR_TEXT}</p></article></div>",
    "unmarked comments": f"<article>{BODY}</article><section>{f'<p>{FIRST_PARAGRAPH}</p>' * 3}</section>",
    "comments beside the text": f"<div class=a>{BODY.replace('</h1>', '</h1><div class=b>')}</div>"
    f"<div class=c>{f'<div class=d><b>Ann</b><p>{SECOND_PARAGRAPH}</p></div>' * 2}</div></div>",
    "nested comments": f"<article>{BODY}{f'<article><p>{FIRST_PARAGRAPH}</p></article>' * 9}</article>",
    "unmarked advert": f"<div>{BODY.replace('<h2>', f'<div class=zq>{SIDEBAR_TEXT}</div><h2>')}</div>",
    "misleading names": f"<article class='comments-open tag-ads'>{BODY}</article><nav>{FIRST_PARAGRAPH * 9}",
    "only divs": f"<div class=a>{SIDEBAR_TEXT}</div><div class=b><div class=c>Flood</div><div>{FIRST_PARAGRAPH}</div>"
    f"<div class=d>After</div><div class=e>{SECOND_PARAGRAPH}</div><div>Roads Rail End.</div></div>",
    "only line breaks": f"<div><div id=a>{ARTICLE.replace('. ', '.<br>')}</div><div>{SIDEBAR_TEXT}</div>",
    "wrapped paragraphs": f"<div>{BODY.replace(f'<p>{FIRST_PARAGRAPH}</p>', f'<div><p>{FIRST_PARAGRAPH}</p></div>')}</div>",
    "sections": f"<main><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><h2>After</h2><p>{SECOND_PARAGRAPH}"
    f"</section><ul><li>Roads<li>Rail</ul><p>End.</main><div><p>{SIDEBAR_TEXT}</div>",
    "headline apart": f"<div class=a>{BODY.replace('</h1>', '</h1><div class=b>')}</div></div>",
    "heading ids": f"<article>{BODY.replace('<h2>', '<h2 id=side-effects>')}</article>",
    "named places": f"<article>{BODY.replace('After', '<a name=after>After</a>')}</article>",
    "linked headline": f"<article><h1><a href=/flood>Flood</a></h1>{BODY_WITHOUT_HEADLINE}</article>",
    "commentary": f"<div class=commentary><h2>Flood</h2>{BODY_WITHOUT_HEADLINE}</div><div id=comments>{REPLIES}",
    "state in a class": f"{HEADLINE}<div class='text share-enabled'>{BODY_WITHOUT_HEADLINE}</div>",
    "wrapper named for its sidebar": f"<div class=sidebar-right><div>{BODY}</div></div>"
    f"<div id=comments>{REPLIES}</div>",
    "such a wrapper without a headline": "<div class=content-sidebar-wrap>"
    f"<article><h2>Flood</h2>{BODY_WITHOUT_HEADLINE}</article><aside>{SIDEBAR_TEXT}</aside></div>",
    "header in the main part": f"<header><h1>Site</h1></header><main><header>{HEADLINE}</header>"
    f"{BODY_WITHOUT_HEADLINE}</main>",
    "site header in the main part": f"<main><header><h1>Site</h1></header><article>{BODY}",
    "header of a post": f"<div class=post><div class=entry-header>{HEADLINE}</div>{BODY_WITHOUT_HEADLINE}</div>",
    "main by role": f"<div role=main><h2>Flood</h2>{BODY_WITHOUT_HEADLINE}</div><div class=x>{REPLIES}</div>",
    "main by property": f"<div itemprop=articleBody><h2>Flood</h2>{BODY_WITHOUT_HEADLINE}</div><div>{REPLIES}",
    "listed comments": f"<div class=a>{BODY}</div><ol class=z>{f'<li>{REPLY}' * 6}</ol>",
    "comments as paragraphs": f"<div><div class=a>{BODY}</div><div class=z>{REPLIES}</div></div>",
    "two headlines": f"<div class=t><h1>Site</h1><p>{SIDEBAR_TEXT}</p></div><div class=a>{BODY}</div>",
    "fallbacks and search": f"<article>{BODY}<noframes>{SIDEBAR_TEXT}</noframes><div role=search><p>{SIDEBAR_TEXT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Title</title><style>p{}</style><script>x='</p><p>code.'</script></head>"
    assert (
        extract_main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE
    )


def test_preserves_all_article_content():
    page = (
        f"<article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</p></section>"
        "<section><div><blockquote>So wet</blockquote></div><pre>a   b</pre></section>"
        "<table><tr><th>Day<td>12</table><p>See <a href=/m>the map</a> for the details.</article>"
    )
    assert (
        extract_main_text(page)
        == f"Flood {FIRST_PARAGRAPH} So wet a b Day 12 See the map for the details."
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div id=comments>{f'<article>{REPLIES}</article>' * 2}</div>",
        f"<div class=masthead><h1>Site</h1>{SIDEBAR_TEXT}</div><footer>{REPLIES}</footer>",
        f"<aside><h1>More</h1>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</aside><footer>{REPLIES}</footer>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_main_text(page) == ""


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> un<b>bro</b>ken,\n\t a&amp;b &#233;&euro; &amp;lt;<br>next"
    page += "<!-- <p>no --> 1 < 2 <p>last"
    assert extract_main_text(page) == "unbroken, a&b é€ &lt; next 1 < 2 last"
    assert extract_main_text("<p>one<p>two", separator="\n") == "one\ntwo"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 50_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert (
        extract_main_text(f"{FIRST_PARAGRAPH} &amp" + "<a " * 100_000)
        == f"{FIRST_PARAGRAPH} &"
    )
    assert extract_main_text(f"<p><b>{FIRST_PARAGRAPH}" * 20_000) == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div class=ad>",
    "</div>",
    "<a>",
    "</a>",
    "<li>",
    "<td>",
    "<tr>",
    "<h1>",
]
HTML_FRAGMENTS += ["<![", "<!", "<?", "<!--", "<script>", "<svg/>", "</", "<", ">"]
HTML_FRAGMENTS += [
    "&#",
    "&#x110000;",
    "a. ",
    "<article>",
    "<main>",
    "<section>",
    "<div>",
    "<br>",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_handles_malformed_html(page):
    text = extract_main_text(page)
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", MENU),
        (None, "u", BODY),
        (5, "u", "😀 é"),
    ]
    records = (
        dict(zip(("page_id", "url", "html"), p, strict=True))
        for p in [*pages, pages[-1]]
    )
    pages_df = add_conflicting_columns(
        make_df(spark, records, "page_id long, url string, html string, text int")
    )
    assert rows(extract_articles(pages_df)) == [
        (None, "u", ARTICLE, len(ARTICLE)),
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", "", 0),
        (5, "u", "😀 é", 3),
        (5, "u", "😀 é", 3),
    ]
    assert rows(extract_articles(pages_df.limit(0))) == []
