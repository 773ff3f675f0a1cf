"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import math
import re

import pytest

from gridtally.llm import jobs
from gridtally.llm.dom import Page, visible_text
from gridtally.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    extract_page_text,
    build_site_style_trees,
)
from tests.llm.corpora import (
    LONG_TEXT,
    generate_prose,
    stored,
    table,
    with_clashing_columns,
)
from tests.results import collect_by_key


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def sample_article(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
        "<b>", ""
    )
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("</?(?:h1|p|br)>", article_html)
    )
    return "\n".join(filter(None, blocks))


def make_non_semantic_page(seed):
    """Return a page without semantic markup and its article text. The legal notice is longer than the article."""
    article = [
        generate_prose(1, (seed, "title")),
        *(generate_prose(2, (seed, i)) for i in range(1 + seed % 3)),
    ]
    links = "".join(
        f"<li><a href='/{i}'>{generate_prose(1, (seed, 'link', i))}</a>"
        for i in range(5)
    )
    page = f"""<div class=k1>Example Gazette</div><div class=k2>{generate_prose(1, ("advert", seed % 7))}</div>
        <div class=k3><div class=k4><h1>{article[0]}</h1><p>{"<p>".join(article[1:])}
        <div class=k5>Pass this story on to a friend</div></div><ul>{links}</ul></div>
        <div class=k6><p>{generate_prose(9, "legal")}</p></div>"""
    return page, "\n".join(article)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a <b>b</b>c &amp;lt; &#233;&nbsp;\n d<p>e<br>f", "a bc &lt; é d\ne\nf"),
        (
            "<title>t</title><script>a = '</p>'</SCRIPT><!-- <p>b --><style>c{}</style>d",
            "d",
        ),
        ("<p title='a > b'>1 < 2</p></div><ul><li>a<li>b</ul>", "1 < 2\na\nb"),
        (
            "a<button>b</button><span hidden><span>c</span>d</span><svg/>e<p unfinished",
            "ae",
        ),
        (
            "<div>a<button><p>b</p>never closed</div>c<noscript><p>d</noscript>e",
            "a\nce",
        ),
        pytest.param(f"a&#{'9' * 5_000};b", "a\ufffdb", id="overlong reference"),
    ],
)
def test_parses_html_leniently(markup, text):
    assert visible_text(markup) == text


@pytest.mark.parametrize("markup_hints", [True, False])
def test_extracts_exact_article_text_from_sample_pages(
    spark, large_extract, markup_hints
):
    articles = {
        page_id: sample_article(page)
        for page_id, page in stored(large_extract, "pages", "page_id", "html").items()
    }
    extracted = extract_main_text(
        jobs.read(spark, large_extract, "pages"),
        PruningConfig(markup_hints=markup_hints),
    )
    assert collect_by_key(extracted, "page_id", "text") == articles


def test_job_handles_single_page_hosts(spark, small_extract):
    articles = {
        page_id: sample_article(page)
        for page_id, page in stored(small_extract, "pages", "page_id", "html").items()
    }
    actual = collect_by_key(
        jobs.html_extraction(spark, small_extract), "page_id", "text", "n_chars"
    )
    assert actual == {
        page_id: (article, len(article)) for page_id, article in articles.items()
    }


def test_entropy_pruning_removes_boilerplate_without_semantic_markup(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    site = {
        page_id: make_non_semantic_page(page_id) for page_id in range(20)
    } | dict.fromkeys(range(20, 30), make_non_semantic_page(0))
    rows = [
        (page_id, f"https://Gazette.example/{page_id}", page)
        for page_id, (page, _) in site.items()
    ]
    actual = collect_by_key(
        extract_main_text(pages(spark, rows).repartition(4)), "page_id", "text"
    )
    assert actual == {page_id: article for page_id, (_, article) in site.items()}


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_removes_boilerplate_from_small_section_of_large_host(
    spark, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    section = {
        f"https://gazette.example/section/{i}": make_non_semantic_page(i)
        for i in range(20)
    }
    rows = [(None, url, page) for url, (page, _) in section.items()]
    rows += [
        (i, f"https://gazette.example/{i}", f"<div>Note {i}</div>")
        for i in range(5_000)
    ]
    actual = collect_by_key(extract_main_text(pages(spark, rows)), "url", "text")
    assert len(actual) == len(rows)
    assert {url: actual[url] for url in section} == {
        url: article for url, (_, article) in section.items()
    }


def test_computes_node_entropies(spark):
    bodies = ["<p>same</p>", "<p>same</p>", "<p>else</p>", "<h2>more</h2>"]
    node = build_site_style_trees(
        pages(
            spark,
            [
                (page_id, "http://a.example", body)
                for page_id, body in enumerate(bodies)
            ],
        )
    ).first()
    assert (node.host, node.pages, node.styles, node.chars) == ("a.example", 4, 2, 4)
    assert node.presentation == pytest.approx(
        -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4)
    )
    assert node.content == pytest.approx(1 - math.log(2, 4) / 2)


@pytest.mark.parametrize(
    "wrapper", ["<div class='page has-sidebar'>{}</div>", "<form>{}</form>"]
)
def test_prunes_single_page_using_markup_hints(wrapper):
    page = f"""<header><h1>Gazette</h1></header><div id=cookieNotice>{generate_prose(3, 0)}</div>
        <main><article><header><h1>Title</h1></header><p>Short, with <a href=x>a link</a>.</p>
        <aside>{generate_prose(3, 1)}</aside><table><tr><td>1<td>2</table><form>Your name</form></article>
        <section class=comments><article><p>{generate_prose(30, 2)}</p></article></section></main><footer>End</footer>"""
    assert (
        extract_page_text(Page(wrapper.format(page)), {}, PruningConfig())
        == "Title\nShort, with a link.\n1\n2"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (3, None, "<nav>Menu</nav>No markup", "No markup"),
        (4, "::", "<div>" * 5_000 + LONG_TEXT, LONG_TEXT),
        *[(5, "http://b.example", "<div>Left</div><div>Also</div>", "Left\nAlso")] * 3,
        (None, "http://c.example", "<p>No id", "No id"),
    ]
    result = extract_main_text(
        with_clashing_columns(pages(spark, [row[:3] for row in rows]))
    )
    assert sorted(result.collect(), key=lambda row: row.page_id or 9) == [
        (*row[:2], row[3]) for row in rows
    ]


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()


LAYOUTS = {
    "long comments": "<div class=a><h1>{title}</h1><p>{start}</p><p>{end}</p></div><div class=b>{comments}</div>",
    "title apart": "<div><header><h1>{title}</header><div class=b><p>{start}</div><div><p>{end}</div><div id=c><p>Bio",
    "inset": "<div class=a><h1>{title}</h1><p>{start}</p><div class=b>{advert}</div><p>{end}</p></div>",
    "bare boxes": "<div><h1>Gazette</h1></div><div><div>{title}</div><div>{start}</div><div>{end}</div></div><div>Ends",
    "table": "<table><tr><td colspan=2>Gazette<tr><td>{menu}<td><h1>{title}</h1>{start}<br><br>{end}<td>{advert}",
    "loose notice": "<p>{advert}</p><div class=a><h1>{title}</h1><p>{start}<ul><li>{end}</ul></div>{menu}",
}


def test_extracts_articles_from_common_layouts_without_semantic_names(spark):
    rows, articles = [], {}
    for page_id, (name, layout) in enumerate([*LAYOUTS.items()] * 4):
        parts = {
            part: generate_prose(size, (page_id, part))
            for part, size in {"title": 1, "start": 3, "end": 9}.items()
        }
        comments = "".join(
            f"<div class=d><b>Reader {i}</b><p>{generate_prose(5, (page_id, i))}</div>"
            for i in range(4)
        )
        page = layout.format(
            **parts,
            comments=comments,
            advert=generate_prose(1, page_id // 12),
            menu="<a href=/>Home</a>",
        )
        rows.append((page_id, f"http://{name.replace(' ', '-')}.example/", page))
        articles[page_id] = "\n".join(parts.values())
    assert (
        collect_by_key(extract_main_text(pages(spark, rows)), "page_id", "text")
        == articles
    )
