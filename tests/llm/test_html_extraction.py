"""Test main-text extraction from HTML. All pages and reader comments are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries
from cupel.llm.html_extraction import (
    ConsensusConfig,
    extract_main_text,
    select_host_paths,
    main_text,
)
from cupel.llm.page_layout import parse_page
from tests.llm import corpora
from tests.llm.corpora import sort_rows, make_input_df, prose

ONE = "The first paragraph has a fair number of words."
TWO = "A second one follows it at once."
BODY_HTML = f"<p>{ONE}</p><p>{TWO}</p>"
TEXT_WITH_TITLE = f"Title\n\n{ONE}\n\n{TWO}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Shop</a></ul>'
TAG_SOUP = """<p> </p> <div> </div> <a> </a> <article> <header> <li> <td> <b> </b> <h1> <svg> </svg>
<![ <!-- < & x"""
READER_COMMENT = (
    "A reader goes on and on about the article at much greater length than it has. " * 3
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article><h1>Title</h1>{BODY_HTML}</article>",
        f"<main><article><header><h1>Title</h1></header><div>{BODY_HTML}</div><footer>Tags</footer>",
        f"<article><header><h1>Title</h1><p>By Ann</header>{BODY_HTML}<article>{READER_COMMENT}</article>",
        f"<div><div id='header'><h1>Site</h1></div><div><h2>Title</h2>{BODY_HTML}</div></div><p>Imprint",
        f"<div><h1>Title</h1><p>{ONE}</p><div><a href='/'>Buy now</a></div><p>{TWO}</div>",
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><div>{BODY_HTML}</div></div><div>Imprint</div>",
        f"<body><h1>Title</h1>{MENU_HTML}{BODY_HTML}<div id='footer'>Imprint</div>",
        f"<div><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}</section></div>",
        f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{ONE}<br> <br>{TWO}<tr><td>Imprint</table>",
        f"<form><div class='sidebar-on'><div><h1>Title</h1>{BODY_HTML}</div><aside>Side</aside></form>",
        f"<div><h1>Title</h1>{BODY_HTML}<div id='comments'><article><p>{READER_COMMENT}</article></div></div>",
        f"<div class='cookieNotice'>{READER_COMMENT}</div><div><h1>Title</h1>{BODY_HTML}</div>",
        f"<article class='post tag-social'><h1>Title</h1>{BODY_HTML}</article><aside>{READER_COMMENT}</aside>",
        f"<article><h1 id='sharing-cookies'>Title</h1>{BODY_HTML}<form>Name<input></form></article>",
        f"<article><h1>Title</h1><p>{ONE}<div class='ad-slot'>Buy</div><p hidden>No<p>{TWO}<a hr",
        f"<article><h1>Title</h1><script>s='</p>'</script><!-- <p>x --><style>p{{}}</style>{BODY_HTML}",
    ],
)
def test_extracts_article_from_common_layouts(page):
    assert main_text(page, []) == TEXT_WITH_TITLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n&amp;&nbsp;&#233;&#x4e2d; <b>bo</b>ld<br>&lt;p&gt; </p>",
            "a & é中 bold <p>",
        ),
        (
            "<article><p><b>a<br><p>b</b> c<ul><li>d<li>e</ul>f",
            "a\n\nb c\n\nd\n\ne\n\nf",
        ),
        ("<article><p>Text</p><p><a>only</a> <a>links</a></p>", "Text\n\nonly links"),
        ("<P title='a>b' CLASS=x>1 < 2<svg/><TITLE>no</TITLE> b<script>cut", "1 < 2 b"),
        pytest.param(f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="long numbers"),
        ("plain text, R&D", "plain text, R&D"),
        ("<![if old]><p>kept<![bogus[x]]>", "kept"),
        ("<header><h1>Our own fine site</h1></header><nav>Menu</nav>", ""),
        ("<div class='ad'>Buy</div><footer>Imprint</footer>", ""),
        ("", ""),
    ],
)
def test_blocks_are_decoded_and_joined(page, text):
    assert main_text(page, []) == text


def test_deeply_nested_and_long_pages_are_fully_parsed():
    assert main_text("<div><b>" * 30_000 + "deep", []) == "deep"
    assert main_text("<p>start" + "<a b='<!--" * 200_000, []) == "start"
    assert main_text("<ul><li>x" * 30_000, []) == "\n\n".join(["x"] * 30_000)


@given(st.lists(st.sampled_from(TAG_SOUP.split()), max_size=25).map("".join))
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_yields_normalized_whitespace(page):
    text = main_text(page, [])
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize("broadcast_hosts", [1000, 1, 0])
def test_host_consensus_selects_article_over_longer_unmarked_comments(
    spark, broadcast_hosts
):
    rng = random.Random(18)

    def make_page(class_suffix: int, article: str, comments: str) -> str:
        return f"<div class='k{class_suffix} t'><p>{article}</div><div class='z'><p>{comments}</div>"

    articles = [prose(rng, 60) for _ in range(8)]
    comments = prose(rng, 200)
    long_comments_page = make_page(9, articles[0], comments)
    cases = [
        (i, "http://a.test/", make_page(i, article, "Nice"), article)
        for i, article in enumerate(articles)
    ]
    cases += [
        (10, "http://A.test/long", long_comments_page, articles[0]),
        (11, "http://a.test/other-layout", "<section>Own text</section>", "Own text"),
        (12, "http://lone.test/", long_comments_page, comments),
        (None, None, "<p>No host \U0001f600", "No host \U0001f600"),
        *[(13, "http://b.test/", None, "")] * 2,
    ]
    pages_df = corpora.with_conflicting_columns(
        make_input_df(spark, "pages", [case[:3] for case in cases])
    )
    result_df = extract_main_text(
        pages_df, ConsensusConfig(broadcast_hosts=broadcast_hosts)
    )
    assert sort_rows(result_df) == sort_rows(
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


@pytest.mark.parametrize(
    "part", ["<section><p>{}</section>", "<div class=text><p>{}</div>"]
)
def test_single_section_host_consensus_does_not_truncate_multi_section_pages(
    spark, part
):
    rng = random.Random(19)
    articles = [
        [prose(rng, rng.randint(20, 60)) for _ in range(n)] for n in [1] * 8 + [2, 3, 9]
    ]
    pages = [
        f"<div class=post>{''.join(map(part.format, sections))}</div>"
        for sections in articles
    ]
    rows = [(i, "http://a.test/", page) for i, page in enumerate(pages)]
    result_df = extract_main_text(make_input_df(spark, "pages", rows)).select(
        "page_id", "text"
    )
    assert sort_rows(result_df) == sort_rows(
        [(i, "\n\n".join(sections)) for i, sections in enumerate(articles)]
    )


@pytest.mark.parametrize(
    ("tag", "layout", "kept"),
    [
        ("section", "<h1>T</h1>[<p>a]<h2>U</h2><p>b</p>[<p>cc]<p>d", "T a U b cc d"),
        (
            "section",
            f"<h1>T</h1>[<p>a][<p>bb]<h3>No</h3><div class=z><p>{READER_COMMENT}</div>",
            "T a bb",
        ),
        (
            "section",
            "[<p>aaaa]<div class=z>No</div><aside>No</aside>[<p>b][No]",
            "aaaa b",
        ),
        ("section", "[<p>aaaa][<table><tr><td>b</table>]", "aaaa b"),
        (
            "section",
            "[<p>aa][<p>bb]<div class=quote>c</div>[<p>dd][<p>ee]",
            "aa bb c dd ee",
        ),
        ("section", "[<p>a]</div><div class=post>[<p>bb]", "a bb"),
        ("div", "[<p>a][<p>b][<p>c][<p>d]", "a b c d"),
        ("div", "[<p>aaaa][<p>No]", "aaaa"),
        ("article", "[<p>aaaa][<p>No]", "aaaa"),
    ],
)
def test_sections_at_selected_path_are_merged_without_boilerplate(tag, layout, kept):
    def make_page(template: str) -> str:
        return "<div class=post>" + template.replace("[", f"<{tag}>").replace(
            "]", f"</{tag}>"
        )

    container = parse_page(make_page(f"[{BODY_HTML}]")).best_container()
    assert container.tag == tag
    assert main_text(make_page(layout), [container.path]).split("\n\n") == kept.split()


def test_tied_paths_are_both_selected_and_sorted_by_name(spark):
    layouts = ["<body><div class='b-7'>x</div>", "<body><div class='a'>x</div>"] * 2
    (host,) = select_host_paths(
        make_input_df(spark, "pages", [(1, "h://s/", layout) for layout in layouts])
    ).collect()
    assert [(winner.path, winner.votes) for winner in host.winners] == [
        ("body>div.a", 2),
        ("body>div.b-", 2),
    ]
    assert sort_rows(extract_main_text(make_input_df(spark, "pages", []))) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = corpora.read_sample_rows(sample_dir, "pages")
    expected = [(page_id, url, extract_article(page)) for page_id, url, page in pages]
    assert sort_rows(
        queries.page_texts(spark, sample_dir).drop("n_chars")
    ) == sort_rows(expected)
