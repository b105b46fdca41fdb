"""Tests for article extraction on synthetic pages with common site layouts."""

import html
import re

import pytest

from lanewise.llm import html_blocks, main_text, queries
from lanewise.llm.html_blocks import parse_blocks
from lanewise.llm.main_text import with_main_text
from tests.llm.corpus import documents, prose
from tests.llm.folders import read_sample_table
from tests.support import data_folder, collect_sorted_rows

A, B, C, OTHER, LONGER = (
    prose(seed, size) for seed, size in enumerate((60, 45, 70, 14, 300))
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
POSTS = "".join(f"<div class=cc><b>Reader {n}</b><p>{C}</div>" for n in range(5))
PAGES = {
    "semantic tags": (
        f"""<header><h1>Site</h1><p>{OTHER}</header><nav><ul>{LINKS}</ul></nav><main><article>
        <header><h1><a href="/">Title</a></h1><p>By someone</p></header><p>{A}<aside><p>{OTHER}</aside><h2>Part</h2>
        <ul><li>one<li>two</ul><div class="ad-slot">{OTHER}</div><blockquote><p>Quoted</blockquote><p>{B}
        <form><p>{OTHER}<button>Send</button></form><footer>Tags</footer></article>
        <section id="comments"><article><p>{LONGER}</article></section></main><footer><p>{OTHER}</footer>""",
        ["Title", A, "Part", "one", "two", "Quoted", B],
    ),
    "unnamed wrappers": (
        f"""<div class=k1><ul>{LINKS}</ul></div><div class=qq><div class=zx><h1>Title</h1><div class=yy>
        <p>{A}</p><p>Yes.</p><p>{B} <a href=/x>more</a></p></div></div>
        <div class=ww><h3>About</h3><p>{OTHER}</div></div>
        <div class=vv>{OTHER}</div>""",
        ["Title", A, "Yes.", f"{B} more"],
    ),
    "paragraphs as divs": (
        f"<div id=aa>{OTHER}</div><div id=bb><h1>Title</h1><div>{A}</div><div>{B}</div></div><div id=cc>{OTHER}</div>",
        ["Title", A, B],
    ),
    "table layout": (
        f"<table><tr><td class=l><ul>{LINKS}</ul><td class=m><h1>Title</h1><p>{A}<p>{B}<td class=r><p>{OTHER}</table>",
        ["Title", A, B],
    ),
    "sections and a table": (
        f"""<article><h1>Title</h1><p class=lead>Short lead.</p><section class=first><h2>One</h2><p>{A}<p>{B}<p>{C}
        <table><tr><th>Year<td>2020</table></section><section class=last><h2>Two</h2><p>The end.</section></article>""",
        ["Title", "Short lead.", "One", A, B, C, "Year", "2020", "Two", "The end."],
    ),
    "a form around everything": (
        f"""<body class=sidebar><form><div class=menu>{OTHER}</div><div class="content has-sidebar"><h1>Title</h1>
        <p>{A}<p>{B}</div><div class=cookieNotice><p>{C}</div></form>""",
        ["Title", A, B],
    ),
    "a layout named after its sidebar": (
        f"<p>{OTHER}<div class=sidebar-left><main><h1>Title</h1><p>{A}</main><aside><p>{B}</aside></div>",
        ["Title", A],
    ),
    "a short article among long furniture": (
        f"<div class=ad>{LONGER}</div><article><h1>Hi</h1><p>Hi</article><footer>{LONGER}</footer>",
        ["Hi", "Hi"],
    ),
    "sections named like furniture": (
        f"""<article><h1>Title</h1><p>{A}<section id=side-effects><h2>Side effects</h2><p>{B}</section>
        <h2 id=related-work>Related work</h2><p>{C}<section id=discussion><p>{OTHER}</section>
        <section id=comments><p>{A}</section></article>""",
        ["Title", A, "Side effects", B, "Related work", C, OTHER],
    ),
    "unnamed comments after the article": (
        f"<main><article><h1>Title</h1><p>{A}<p>{B}</article><div class=kommentare><p>{C}<p>{B}<p>{A}</div></main>",
        ["Title", A, B],
    ),
    "unnamed comments with bylines": (
        f"""<div class=aa><h1>Title</h1><p>{A}<p>{B}<div class=bb>
        {POSTS}</div></div>""",
        ["Title", A, B],
    ),
    "like wrappers that are the article": (
        f"<h1>Title</h1><div class=part><p>One.<p class=text>{A}</div><div class=part><p>Two.<p class=text>{B}</div>",
        ["Title", "One.", A, "Two.", B],
    ),
    "only furniture": (f"<nav><ul>{LINKS}</ul></nav><footer><p>{A}</footer>", []),
    "no markup": ("just text", ["just text"]),
    "very long": (f"<p>{A}" * 20_000, [A] * 20_000),
    "very deep": ("<div><b>" * 20_000 + A + "</i></span>" * 20_000, [A]),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = documents(
        spark, [(None, page, name) for name, (page, _) in PAGES.items()] * 2
    )
    assert with_main_text(pages.limit(0), html="text").isEmpty()
    return collect_sorted_rows(with_main_text(pages, html="text"), "source", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert [text.splitlines() for source, text in extracted if source == name] == [
        PAGES[name][1]
    ] * 2


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a&amp;b &#233;&nbsp;\n<b>c</b>d<br>e </p>f", ["a&b é cd e", "f"]),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><![odd]><p>z',
            ["z"],
        ),
        (
            "<p>a<span hidden>x</span><svg><text>x</text></svg>b<div style='display: none'><p>x</div>c",
            ["ab", "c"],
        ),
        ("<b><p>a</b>b</p><h2>c</h3>d", ["ab", "c", "d"]),
        ("<p hidden>x<p>a", ["a"]),
    ],
)
def test_parsed_blocks_match_browser_rendering(markup, blocks):
    assert [block.text for block in parse_blocks(markup)] == blocks


def article(page):
    blocks = re.split(
        "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
    return "\n".join(" ".join(text.split()) for text in texts if text.strip())


def test_extracts_article_from_every_sample_page(spark):
    pages = read_sample_table("pages").itertuples()
    expected = [
        (page.Index, page.url, text := article(page.html), len(text)) for page in pages
    ]
    assert collect_sorted_rows(
        queries.page_texts(spark, data_folder("sf0.01"))
    ) == sorted(expected)


def test_threshold_removes_sample_boilerplate_without_keyword_hints(monkeypatch):
    pages = list(read_sample_table("pages").html)
    assert all(
        len(main_text._extract_main_text(page, 0).splitlines())
        == len(parse_blocks(page))
        for page in pages
    )
    monkeypatch.setattr(html_blocks, "_FURNITURE_WORDS", set())
    assert [main_text._extract_main_text(page, 0.35) for page in pages] == list(
        map(article, pages)
    )


@pytest.mark.parametrize("threshold", [0.2, 0.35, 0.6, 0.9])
def test_distant_tag_paths_are_selected_by_unsmoothed_scores(threshold):
    columns = [
        [prose(10 * n + block, 5 + 9 * n) for block in range(1 + n % 3)]
        for n in range(9)
    ]
    named_columns = zip("bcdefghij", columns)
    page = "".join(
        f"<div class={name}><div><p>{'<p>'.join(col)}</div></div>"
        for name, col in named_columns
    )

    def score(blocks):
        chars = sum(map(len, blocks))
        periods = sum(block.count(".") for block in blocks)
        return (
            chars * chars / len(blocks) * (1 + periods) * (1 + periods / len(blocks))
        ) ** 0.25

    expected = [
        block
        for col in columns
        if score(col) >= threshold * max(map(score, columns))
        for block in col
    ]
    assert main_text._extract_main_text(page, threshold).splitlines() == expected
