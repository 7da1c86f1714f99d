"""Tests for main text extraction. All pages defined in this file are synthetic."""

import html
import json
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import queries
from purser.llm.article_slots import Slot
from purser.llm.html_tokens import parse_page
from purser.llm.main_text import article_text, extract_main_text, infer_wrappers
from purser.llm.wrappers import Term
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import assert_rows, read_pandas, table

PAGES_SCHEMA = "page_id long, url string, html string"
TAGS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<ul>",
    "<li>",
    "<h2>",
    "</h2>",
    "<br>",
    "a",
    "b",
]

LAYOUTS = {
    "landmarks": """<header><h1>Site</h1></header><nav>{menu}</nav>
        <main><article><header><h1>{title}
        </h1></header>{body}<form><p>{aside}</p></form><footer>{aside}</footer></article>
        <section id=comments>{comments}</section></main><aside>{aside}</aside>""",
    "names": """<div class="page sidebar-left"><div id=topMenu>{menu}</div><div class=cookie-notice>
        {aside}</div><div class="post post-{number}"><h1>{title}</h1><div class=entry>{body}
        <div class=ad_slot>{aside}</div></div></div>
        <div class=comment-list>{comments}</div></div>""",
    "no hints": """<div>{menu}</div>
        <div><h1>{title}</h1>{body}<div>Tell a friend about us</div></div>
        <div><h3>More</h3>{aside}</div><div>{comments}</div><div>Made by the site</div>""",
    "title apart": """<div class=a>{menu}</div><div class=b><h1>{title}</h1></div>
        <div class=c>{body}</div><div class=d>{aside}</div><div class=e>{comments}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{aside}</table><p>Made by us""",
}


def page(layout, number):
    """Generate a page with the given layout and return its HTML and expected article text."""
    word_lists = (prose(99 * number + i, 8 + 9 * i) for i in range(4 + number % 3))
    title, aside, *blocks = map(" ".join, word_lists)
    comment_template = "<div><p>{}</p></div>"
    parts = {
        "menu": "<ul>"
        + "".join(f"<li><a href=/{w}>{w}</a>" for w in prose(number, 9))
        + "</ul>",
        "body": "".join(f"<p>{block}</p>" for block in blocks),
        "comments": "".join(
            comment_template.format(" ".join(prose(-i, 25))) for i in range(number % 5)
        ),
    }
    markup = LAYOUTS[layout].format(number=number, title=title, aside=aside, **parts)
    return f"<html><body>{markup}</body></html>", "\n".join([title, *blocks])


def induce_wrapper(pages):
    return reduce(Term.merged, (Term.literal(parse_page(markup)) for markup in pages))


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><h2>Ann</h2><dl><dt>a<dd>1</dl>",
        "<h1>Books</h1><h2>Bob</h2><p>new</p><dl><dt>b<dd>2<dt>c<dd>3</dl>",
    ]
    wrapper = induce_wrapper(pages)
    assert str(wrapper) == (
        "<#page><h1>Books</><h2>#TEXT</>(<p>new</>)?<dl>(<dt>#TEXT</><dd>#TEXT</>)+</></>"
    )
    assert wrapper.matches(
        parse_page("<h1>Books</h1><h2>Cy</h2><dl>" + "<dt>x<dd>9" * 5)
    )
    assert not wrapper.matches(parse_page("<h1>Books</h1><dl><dt>a<dd>1</dl>"))


@given(
    st.lists(
        st.lists(st.sampled_from(TAGS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_wrapper_matches_all_training_pages(pages):
    wrapper = Term.from_lists(induce_wrapper(pages).to_lists())
    assert all(wrapper.matches(parse_page(markup)) for markup in pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_unseen_pages(layout):
    wrapper = Slot(induce_wrapper(page(layout, number)[0] for number in range(8)))
    for markup, article in (page(layout, number) for number in range(20, 30)):
        assert article_text(markup, wrapper) == article


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> a \n&amp;lt; <b>b</b>c&#x41;&copy;<p>d<br>e < f",
            "a &lt; bcA©\nd\ne < f",
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<p>a <span class=ad>buy <span>now</span>!</span>b<button>go</button><p hidden>no",
            "a b",
        ),
        (
            "<article><p>kept<div class=ad>no</div>too</article><p>cut <a hre",
            "kept\ntoo",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("plain", "plain"),
        (
            "<h2 id=social-life>a</h2><pre>b <span class=comment># c</span></pre>",
            "a\nb # c",
        ),
    ],
    ids=[
        "references",
        "scripts",
        "inline furniture",
        "broken",
        "deep",
        "plain",
        "topical names",
    ],
)
def test_handles_malformed_and_edge_case_markup(markup, expected):
    assert article_text(markup) == expected


@pytest.mark.parametrize(
    "markup",
    [
        "<article><h2 class=section-header>a</h2><p>b c d</p></article>",
        "<article><table><tr class=header><th>a</table><p>b c d</p></article>",
        "<nav>no</nav><article class='post category-social tag-search'><h2>a</h2><p>b c d",
        "<div class='page has-sidebar'><main><h2>a</h2><p>b c d</main><aside>no</aside></div>",
        "<form><article><h2>a</h2><p>b c d</article></form>",
        "<p>a<p>b <a class=related-link href=/c>c</a> <a class=ad href=/buy>no</a> d",
        "<script src=x.js /><p>a<p>b <svg/>c d",
    ],
    ids=[
        "heading",
        "table head",
        "topics",
        "surroundings",
        "form",
        "link",
        "self-closed",
    ],
)
def test_keeps_article_text_that_resembles_boilerplate(markup):
    assert article_text(markup) == "a\nb c d"


@pytest.mark.parametrize(
    "furniture",
    [
        "<button><div>no</div></button><video><p>no</p>no</video>",
        "<ins class=adsbygoogle><div>no</div></ins><a class=ad href=/buy><p>no</p></a>",
        "<div><span class=ad>never <p>closed</div>",
        "<p><span class=ad>never closed",
        "<p style='DISPLAY: none'>no</p>",
    ],
    ids=["silent", "advert", "ended by its box", "ended by a paragraph", "invisible"],
)
def test_boilerplate_removal_drops_nested_blocks_and_keeps_siblings(furniture):
    assert article_text(f"<article><p>a</p>{furniture}<p>b</p></article>") == "a\nb"


def test_extracts_article_repeated_on_every_page_of_site():
    markup, article = page("landmarks", 3)
    wrapper = Slot(induce_wrapper(f"{markup}<!-- visit {i} -->" for i in range(9)))
    assert article_text(markup, wrapper) == article


def test_handles_out_of_sample_pages_and_edge_case_rows(spark):
    cases = [page("names", number) for number in range(40)] + [page("landmarks", 1)]
    cases += [
        (None, ""),
        ("", ""),
        ("<p>long</p>" * 30_000, "\n".join(["long"] * 30_000)),
    ]
    rows = [(i, f"https://Big.invalid:80/{i}", *case) for i, case in enumerate(cases)]
    urls = None, "no url", *["//same.invalid"] * 5
    rows += [(None, url, *page("landmarks", 2)) for url in urls]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, *(row[:3] for row in rows))
    )
    expected = [(i, url, text) for i, url, _, text in rows]
    for training_pages in pages.where("page_id IS NULL OR page_id < 5"), pages:
        wrappers = infer_wrappers(training_pages)
        assert [row.host for row in wrappers.collect()] == ["big.invalid"]
        assert_rows(extract_main_text(pages, wrappers), expected)
    assert_rows(extract_main_text(table(spark, PAGES_SCHEMA)), [])


def site(spark, markups):
    return table(
        spark,
        PAGES_SCHEMA,
        *((i, f"//site.invalid/{i}", m) for i, m in enumerate(markups)),
    )


def test_wrapper_counts_each_distinct_page_once_regardless_of_size(spark):
    texts = [f"page {i}" for i in range(9_000)] + ["x" * (2 << 20)]
    pages = site(spark, (f"<p>{text}" for text in texts + texts[:1] * 500))
    (row,) = infer_wrappers(pages).collect()
    slot = Slot(Term.from_lists(json.loads(row.wrapper)))
    assert (slot.term.seen, slot.chars) == (len(texts), sum(map(len, texts)))


def test_rare_containers_and_lists_are_classified_using_all_host_pages(spark):
    markups, articles = [], []
    for i in range(600):
        blocks = [" ".join(prose(3 * i + k, 20)) for k in range(2 + (i % 100 == 1))]
        markup = f"<article><h1>{blocks[0]}</h1><p>{blocks[1]}</p>"
        markup += "".join(f"<ul><li>{block}</ul>" for block in blocks[2:])
        markup += f"<ul><li><a href=/{i}>see {blocks[0]}</a></ul>" * (i % 10 == 2)
        markups.append(markup + "<div>Tell a friend about us</div>" * (i % 200 == 3))
        articles.append("\n".join(blocks))
    result = extract_main_text(site(spark, markups))
    assert_rows(result.select("page_id", "text"), list(enumerate(articles)))


def test_page_articles_query_returns_article_element_text(spark, data_dir):
    def extract_expected_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_pandas(data_dir, "pages")
    texts = pages.html.map(extract_expected_text)
    expected = zip(pages.page_id, pages.url, texts, texts.map(len))
    assert_rows(queries.page_articles(spark, data_dir), expected)
