import html
import re

import pytest

from filmstrata.llm.main_text import extract_main_text
from filmstrata.llm.queries import page_main_texts
from filmstrata.llm.tables import read_pages
from tests.llm.corpus import sentences, with_conflicting_columns
from tests.llm.layouts import MARKUP_STYLES, generate_random_page
from tests.support import frame, get_executed_plan, collect_sorted_rows

# All pages defined here are synthetic.
A = sentences(1, 60)
B = sentences(2, 40)
C = sentences(3, 30)
NOISE = sentences(4, 200)
MENU = "<ul>" + "<li><a href='/x'>Some other page</a>" * 6 + "</ul>"
TITLED = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
TITLED_TEXT = f"Title {A} {B}"
COMMENT = f"<div><div><a href=/u>ann</a> 2 days ago</div><p>{NOISE}</p><a href=#>Reply</a></div>"

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "all furniture": (
        f"<nav>{MENU}</nav><div class=ad>{NOISE}</div><article></article><footer>Foot</footer>",
        "",
    ),
    "no markup": ("  just\n text ", "just text"),
    "semantic tags": (
        f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>{A}<p>Hi."
        f"<footer>Tags</footer></article><aside><p>{NOISE}</p></aside></main>",
        f"Title {A} Hi.",
    ),
    "class names": (
        f"<div class='page has-sidebar'><div id=cookieNotice><p>{C}</p></div><div class=post-body><p>{A}</p>"
        f"<div class='ad-slot'>Buy</div><p>{B}</p></div><div id=comments><article><p>{NOISE}</p></article></div></div>",
        f"{A} {B}",
    ),
    "no hints at all": (
        f"<div>{MENU}</div><div><h2>Title</h2><p>{A}</p><p>{B}</p></div><div>All rights reserved.</div>",
        f"Title {A} {B}",
    ),
    "a short article among unmarked boxes": (
        f"<div><p>We use cookies, as everyone does.</p></div><div><h1>Title</h1><p>{C}</p></div>"
        "<div>Buy now, pay later, be happy.</div>",
        f"Title {C}",
    ),
    "a teaser beside the article": (
        f"<article><p>{A}</p></article><article><p>Read this next.</p></article>",
        A,
    ),
    "a layout table": (
        f"<table><tr><td>{MENU}<td>{A}<br><br>{B}<td>Advert</table>",
        f"{A} {B}",
    ),
    "links lose to prose": (
        f"<div><p><a href=x>{NOISE}</a> {C}</p></div><div><p>{A}</p><p>{B}</p></div>",
        f"{A} {B}",
    ),
    "siblings": (
        f"<div><h1>Title</h1><div><p>{A}</p><p>{B}</p></div><div>{MENU}</div><div><p>{C}</p><p>{B}</p></div></div>",
        f"Title {A} {B} {C} {B}",
    ),
    "sections of one article": (
        f"<article><section><p>{NOISE}</p></section><section><h2 id=comments>End</h2><p>Bye.</p></section></article>",
        f"{NOISE} End Bye.",
    ),
    "lists, tables and quotes": (
        f"<article><p>{A}</p><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table><blockquote>q</blockquote>",
        f"{A} one two a b c q",
    ),
    "inline markup and references": (
        "<article><p>Un<b>broken</b> <a href='a>b'>link</a>,\n\t&lt;p&gt; &amp;amp; &#233;&#x1F3AC;<br>1 < 2</p>",
        "Unbroken link, <p> &amp; é🎬 1 < 2",
    ),
    "scripts, styles, comments and controls": (
        "<title>T</title><ARTICLE><P>a<script>x='</p><p>no'</script><!-- <p>no --><style>p{}</style> b "
        "<button><span>no</span></button><span hidden><span>no</span>no</span>c</P><form><p>no</p></form></ARTICLE>",
        "a b c",
    ),
    "a form around the page": (
        f"<form><nav>x</nav><div><h1>Title</h1><p>{A}</p><p>{B}</p></div></form>",
        f"Title {A} {B}",
    ),
    "a layout box named after its sidebar": (
        f"<div class=content-sidebar-wrap><div class=content><h2>Title</h2><p>{A}</p></div>"
        f"<div class=sidebar><p>{B}</p></div></div><div id=usercomments><p>{NOISE}</p></div>",
        f"Title {A}",
    ),
    "a class that tells a state": (
        f"<article class='post comments-open'><p>{A}</p></article>",
        A,
    ),
    "the article's header outside an article tag": (
        "<header><h1>Site</h1></header><div class=post><div class=entry-header><h1><a href=x>Title</a></h1></div>"
        f"<div class=entry-content><p>{A}</p><p>{B}</p></div></div>",
        TITLED_TEXT,
    ),
    "a linked title": (
        f"<div><h1><a href=x>Title</a></h1><div><p>{A}</p><p>{B}</p></div></div>",
        TITLED_TEXT,
    ),
    "comments known by their heading": (
        f"<article>{TITLED}<section><h2>2 Comments</h2><article><p>{NOISE}</p></article></section></article>",
        TITLED_TEXT,
    ),
    "a chapter about comments": (
        f"<article>{TITLED}<section><h2>Comments</h2><p>{C}</p><pre>x <span class=comment># one</span></pre></section>",
        f"{TITLED_TEXT} Comments {C} x # one",
    ),
    "comments known by their shape": (
        f"<div><div>{TITLED}</div><div>{COMMENT * 5}</div></div>",
        TITLED_TEXT,
    ),
    "an article that is a list of links and remarks": (
        "<div><h1>Title</h1>"
        + f"<div><h2><a href=x>Item</a></h2><p>{C}</p></div>" * 4
        + "</div><div><p>Imprint</p>",
        "Title" + f" Item {C}" * 4,
    ),
    "unmarked notices": (
        f"<p>Please accept our terms.</p><div>{TITLED}</div><p>Copyright 2020, all rights reserved.</p>",
        TITLED_TEXT,
    ),
    "microdata, labels and custom tags": (
        f"<app-sidebar><p>{NOISE}</p></app-sidebar><div>{TITLED}<div aria-label=Advertisement><p>{C}</p></div>"
        f"<div itemprop=comment><p>{C}</p></div></div>",
        TITLED_TEXT,
    ),
    "a bar of links, but not a lone link": (
        f"<article>{TITLED}<p><a href=1>Share</a> | <a href=2>Mail</a> | <a href=3>Print</a><p><a href=4>Source</a>",
        f"{TITLED_TEXT} Source",
    ),
    "a short part after an advert": (
        f"<div><div class=k>{TITLED}</div><div class=ad>Buy</div><div class=k><p>The end.</p></div></div>",
        f"{TITLED_TEXT} The end.",
    ),
    "a long and a short section": (
        f"<div><h1>Title</h1><section><p>{NOISE}</p></section><section><h2>End</h2><p>Bye.</p></section></div>",
        f"Title {NOISE} End Bye.",
    ),
    "a list that outscores its article": (
        f"<div><h1>Title</h1><p>See:</p><ul><li><p>{NOISE}</p><p>{A}</p><li>more</ul>and so on</div>",
        f"Title See: {NOISE} {A} more and so on",
    ),
    "an empty icon": (f"<article><p>{A} <svg/> {B}</p></article>", f"{A} {B}"),
    "very many titles": (
        "<article>" + "<header><h1>x</h1>" * 20_000,
        " ".join("x" * 20_000),
    ),
    "a tie": (
        f"<div><div><p>{A}</p></div>x</div><nav>y</nav><div><div><p>{A}</p></div>z</div>",
        A,
    ),
    "cut off": (f"</div></p><article><p>{A}<a href='x", A),
    "very deep": ("<div>" * 20_000 + A, A),
    "very long": ("<article>" + f"<p>{A}" * 5_000, " ".join([A] * 5_000)),
    "hostile": (
        "<p>a &#" + "9" * 5_000 + ";</p>" + "<a b=' " * 20_000,
        "a \N{REPLACEMENT CHARACTER}",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = frame(
        spark,
        "name string, html string",
        [(name, page) for name, (page, _) in PAGES.items()],
    )
    return {
        name: result
        for name, *result in collect_sorted_rows(
            extract_main_text(pages_df), "name", "text", "n_chars"
        )
    }


@pytest.mark.parametrize("case", PAGES)
def test_extracts_article_text_without_boilerplate(extracted, case):
    _, expected = PAGES[case]
    assert extracted[case] == [expected, len(expected)]


@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_extracts_exact_article_text_from_random_layouts(spark, style):
    pages_df = frame(
        spark,
        "html string, article string",
        [generate_random_page(seed, style) for seed in range(300)],
    )
    assert extract_main_text(pages_df).filter("text != article").count() == 0


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        frame(spark, "page_id long, html string", [(None, "<p>é</p>")] * 2),
        "TEXT",
        "n_chars",
    )
    assert (
        collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "`a.b`", "text", "n_chars"
        )
        == [(None, "clash", "é", 1)] * 2
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_full_articles_from_sample_pages_without_shuffle(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in collect_sorted_rows(
            read_pages(spark, data_dir), "page_id", "html"
        )
    ]
    assert (
        collect_sorted_rows(page_main_texts(spark, data_dir), "page_id", "text")
        == expected
    )
    assert "Exchange" not in get_executed_plan(page_main_texts(spark, data_dir))
