"""Test main-text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spyhop.llm import queries
from spyhop.llm.extraction import extract_main_text, extract_page_text
from tests.support.rows import load, collect_values

PROSE = (
    "It was one of the days on which the river ran so low that they could walk to the other side. "
    * 3
).strip()
LINKS = "<div><a href='/a'>Home</a> | <a href='/b'>Archive</a></div>"
KEYWORDS = "cheap flights hotels casino bonus offers discount tickets insurance loans mortgage rates"

PAGES = {
    "short block between good ones": (
        f"<div>{PROSE}</div><div>Yes.</div><div>{PROSE}</div>",
        [PROSE, "Yes.", PROSE],
    ),
    "short block between bad ones": (
        f"<p>{PROSE}</p>{LINKS}<p>Yes.</p>{LINKS}",
        [PROSE],
    ),
    "short block in another container": (
        f"<div><p>{PROSE}<p>The end.</div><div>Top</div>",
        [PROSE, "The end."],
    ),
    "heading": (
        f"{LINKS}<div><h2>Low water</h2></div><div><p>{PROSE}</p></div>",
        ["Low water", PROSE],
    ),
    "no stop words": (
        f"<div>{PROSE}</div><div>{KEYWORDS}</div><div>{PROSE}</div>",
        [PROSE, PROSE],
    ),
    "linked prose": (f"<p>{PROSE}</p><p><a href='/'>{PROSE}</a></p>", [PROSE]),
    "furniture full of prose": (
        f"<div id='cookieNotice'>{PROSE}</div><aside>{PROSE}</aside><div><p>{PROSE}</p></div>"
        f"<section class='reader-comments'><article><p>{PROSE}</p></article></section><form>{PROSE}</form>",
        [PROSE],
    ),
    "article with its own header and an advert": (
        "<header><h1>Site</h1></header><article><header><h1>Title</h1><p>Monday</p></header>"
        f"<p>One.</p><div class='ad'>{PROSE}</div><pre>{KEYWORDS}</pre></article><div>{PROSE}</div>",
        ["Title", "One.", KEYWORDS],
    ),
    "wrappers named like furniture": (
        f"<body class='menu-open'><form><div class='has-sidebar'><main><p>{PROSE}</p></main></div></form>",
        [PROSE],
    ),
    "references, markup and white space": (
        "<title>T</title><script>a='</p>'</script><article><p> a&amp;b \n<i>c</i>d&#233;<br>e<!-- f --><style>g</style>"
        "<p hidden>h<p><b>&lt;i&gt;<br><br>j</article>",
        ["a&b cdé e", "<i>", "j"],
    ),
    "story among unnamed prose": (
        f"<div class='k1'><p>{PROSE}</p></div><div class='k2'><h1>Title</h1></div>"
        + f"<div class='k3'><p>{PROSE}</p><div><p>Aside.</p></div><p>{PROSE[:93]}</p><p>End.</p></div>"
        * 2
        + f"<div class='k4'><h3>Your say</h3>{f'<div><p>Sam</p><p>{PROSE}</p></div>' * 3}</div>",
        ["Title", *[PROSE, "Aside.", PROSE[:93].strip(), "End."] * 2],
    ),
    "story in a wrapper named after its sidebar": (
        f"<div class='content-sidebar-wrap'><div><h1>Title</h1><p>{PROSE}<p>{PROSE}</div></div>",
        ["Title", PROSE, PROSE],
    ),
    "header of a post": (
        f"<div class='site-header'><h1>Site</h1></div><div class='post-header'><h1>Title</h1></div><p>{PROSE}",
        ["Title", PROSE],
    ),
    "main element with unnamed comments": (
        f"<main><div><h1>Title</h1><p>{PROSE}<p>{PROSE}</div><div><p>{PROSE}</div></main>",
        ["Title", PROSE, PROSE],
    ),
    "table layout": (
        f"<table><tr><td>Our site<td><p>{PROSE}<p>{PROSE}<p>End.<td>{PROSE}<tr><td>Imprint</table>",
        [PROSE, PROSE, "End."],
    ),
    "nothing but links": (LINKS, []),
    "deep nesting": ("<div><b>" * 5000 + PROSE, [PROSE]),
    "huge character number": (f"<article><p>a&#{'9' * 5000};b<![odd]>", ["a�b"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_blocks(name):
    page, expected_blocks = PAGES[name]
    assert extract_page_text(page) == "\n".join(expected_blocks)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> </a> <article> </div> <div <![ <!-- <br/> <h1> <b> & ' x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_page_text(" ".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    expected = {}
    for page in load(corpus_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected[page["page_id"]] = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
    assert (
        dict(collect_values(queries.page_texts(spark, corpus_dir), "page_id", "text"))
        == expected
    )


def test_handles_edge_case_rows(spark):
    pages = [None, "", f"<p>{PROSE}", f"<p>{PROSE}", f"<p>{PROSE}" * 20_000]
    df = spark.createDataFrame([(page, 7) for page in pages], "html string, text int")
    assert collect_values(extract_main_text(df), "text") == [
        "",
        "",
        PROSE,
        PROSE,
        "\n".join([PROSE] * 20_000),
    ]
    assert extract_main_text(df.limit(0)).collect() == []
