"""Tests for main text extraction and site template removal. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.html_outline import outline
from tablewright.llm.site_templates import extract_main_text
from tests.llm.support import assert_same_rows, make_corpus_df, random_text
from tests.support import records, rows_of

DDL = "page_id long, url string, html string"
FRAGMENTS = "<p> </p> <div> </div> <b> </b> <a> </a> <li> <td> <nav> <article> <script> <!-- --> <![ < > &# &amp x"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><p> a\n <b>b</b>c &amp;lt; &#233;",
            ["a bc &lt; é"],
        ),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>five<!-- six -->",
            ["one", "two", "three", "four", "five"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<div id=cookieBar>c</div><div class='shadow'>text</div><div class='top-ad'>a</div>",
            ["text"],
        ),
        (
            "<p>out</p><article><header><h1>Title</h1></header><p>in<footer>tags</footer></article>",
            ["Title", "in"],
        ),
        (
            "<article><p>text</p></article><section id=comments><article><p>reply</article></section>",
            ["text"],
        ),
        (
            "<form><div class=has-sidebar><main><h2 id=notice>text</h2></main></div></form>",
            ["text"],
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><p>see <a>this</a> page</p>",
            ["see this page"],
        ),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p>c<span class=ad>d</span><button>e</button>",
            ["c"],
        ),
        ("<b><p>one</b> two</p></div></span>", ["one two"]),
        ("<![ broken]>a<![endif]>", ["a"]),
        *(
            (
                f"<nav>n</nav><{wrapper}><h1>Title</h1><p>The story<aside>a</aside></{wrapper}>",
                ["Title", "The story"],
            )
            for wrapper in (
                "div class='content has-sidebar'",
                "div class='post category-social'",
                "form",
                "div id=ads",
            )
        ),
        ("<form><nav>n</nav><p>The story</form>", ["The story"]),
        (
            "<article><p>closed at <span class=share-price>42 dollars</span> today",
            ["closed at 42 dollars today"],
        ),
        (
            "<p>Read <a class=notice>this</a>. <span class=ad>Buy now</span> More text",
            ["Read this. More text"],
        ),
        (
            "<article><h1>Title</h1><p>story<article><p>a much longer comment</article></article>",
            ["Title", "story"],
        ),
        (
            "<article><h1>Title</h1><article><p>story</article></article>",
            ["Title", "story"],
        ),
        (
            "<article><h2>Next</h2><p>teaser</article><article><h1>Title</h1><p>story</article>",
            ["Title", "story"],
        ),
        (
            "<div><h1>Title</h1><p>The story</div><article><p>teaser</article>",
            ["Title", "The story"],
        ),
        (
            "<h1>Title</h1><article><p>The whole story</article><p>out",
            ["Title", "The whole story"],
        ),
        pytest.param(f"&#{'9' * 5000};", ["�"], id="endless reference"),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_text_blocks_using_markup_only(page, blocks):
    assert [block for block in outline(page).blocks if block] == blocks


@pytest.mark.parametrize(
    "page",
    [
        "<header>Site</header><main><header><h1>Title</h1></header>{story}</main>",
        "<main><div class=page-header><h1>Title</h1></div>{story}</main>",
        "<header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header>{story}</div>",
        "<body class=single-post><header>Site</header><header class=entry-header><h1>Title</h1></header>{story}",
        "<section class=header>Site</section><section><header><h2>Title</h2></header>{story}</section>",
        "<h2 class=section-header>Title</h2>{story}",
        "<table><tr class=header><th>Title</table>{story}",
        "<div class='wrapper sidebar-left'><h2>Title</h2>{story}<div class=sidebar>Most read</div></div>",
        "<div class=sidebar-right><article><h2>Title</h2>{story}</article></div>",
        "<div class='post comments'><h1>Title</h1>{story}</div>",
        "<nav><a>Home</a><article><h1>Title</h1>{story}</article>",
        "<article><h2>Title</h2>{story}</article><article><h1><a>Next</a></h1><p>teaser</article>",
        "<article><h2>Title</h2>{story}</article><aside><article><h1>Next</h1>{longer}</article></aside>",
        "<div><h1>Title</h1>{story}</div><aside><p>Most read<article><h1>Next</h1>{longer}</article></aside>",
        "<div><h1>Title</h1>{story}</div><div id=comments><h1>Comments</h1>{longer}</div>",
        "<article><h1>Title</h1>{story}<div class=comments><article><h1>Kim</h1>{longer}</article></div></article>",
        "<article><h1>Title</h1>{story}<article><h1>Kim</h1>{longer}</article></article>",
        "<article><h1><a>Title</a></h1>{story}<article>{longer}</article></article>",
        "<article><h1>Title</h1>{story}<div class=reader-comments>{longer}</div><ol class=commentlist><li>Yes",
    ],
)
def test_extracts_article_and_headings_without_surrounding_content(page):
    story = "The harbour opened at dawn."
    blocks = outline(
        page.format(story=f"<p>{story}</p>", longer=f"<p>{random_text(1, 40)}</p>")
    ).blocks
    assert [block for block in blocks if block] == ["Title", story]


@pytest.mark.parametrize(
    "page",
    [
        "<div class=sidebar><h2>Most read</h2><p>teaser</div>",
        "<div id=comments><article><p>reply</div>",
    ],
)
def test_boilerplate_only_page_has_no_text(page):
    assert not any(outline(page).blocks)


@given(st.lists(st.sampled_from(FRAGMENTS.split())).map("".join))
def test_malformed_html_produces_valid_subtree_ranges(page):
    blocks, _, subtrees = outline(page)
    assert all(0 <= subtree.first <= subtree.last < len(blocks) for subtree in subtrees)


def test_list_counts_as_prose_only_among_paragraphs():
    page = outline(
        "<ul><li>Home</ul><div><p>First paragraph<ul><li>Yes</ul><p>Second paragraph</div>"
    )
    assert {
        page.blocks[subtree.first] for subtree in page.subtrees if not subtree.has_prose
    } == {"Home"}


def make_page_without_semantic_tags(page_number, *paragraphs):
    """Build a page whose markup does not distinguish the article from the banner, rotating offer or closing line."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div class=k1>Gazette</div><div>{body}<p>Tell a friend.</p></div><div class=k2>Offer {page_number % 3}</div>"


def test_removes_repeated_subtrees_per_host(spark, either_join):
    articles = [
        (
            n,
            [
                random_text(n, 20),
                "A much quoted saying." if n % 3 else random_text(50 + n, 9),
            ],
        )
        for n in range(15)
    ]
    cases = [
        (
            n,
            f"http://News.example:80/{n}",
            make_page_without_semantic_tags(n, *paragraphs),
            "\n".join(paragraphs),
        )
        for n, paragraphs in articles
    ]
    full_text = "Gazette\nOnly story\nTell a friend.\nOffer 0"
    cases += [
        (
            n,
            f"https://mirror.example/{n}",
            make_page_without_semantic_tags(0, "Only story"),
            full_text,
        )
        for n in range(20, 26)
    ]
    cases += [
        (n, url, make_page_without_semantic_tags(0, "Only story"), full_text)
        for n, url in [(30, None), (None, "no url")]
    ]
    cases += [
        (40, "//news.example", None, ""),
        (41, "//news.example", "", ""),
        cases[0],
    ]
    long_article = [f"Paragraph {i}" for i in range(40_000)]
    cases += [
        (
            50,
            "https://user@news.example/long",
            make_page_without_semantic_tags(1, *long_article),
            "\n".join(long_article),
        )
    ]
    result_df = extract_main_text(
        make_corpus_df(spark, [case[:3] for case in cases], DDL)
    ).select("page_id", "url", "text")
    assert_same_rows(
        rows_of(result_df), [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_removes_subtree_at_page_count_threshold_regardless_of_page_fraction(spark):
    def make_page(n):
        banner = (
            "<div>Sport</div>" if n < 100 else "<div>Chess</div>" if n < 199 else ""
        )
        return f"{banner}<p>The story with the number {n}</p>{'<h2>Most read</h2>' * (n < 5000)}"

    pages_df = make_corpus_df(
        spark, [(n, "//news.example", make_page(n)) for n in range(10_100)], DDL
    )
    expected = [
        (n, "Chess\n" * (100 <= n < 199) + f"The story with the number {n}")
        for n in range(10_100)
    ]
    assert_same_rows(
        rows_of(extract_main_text(pages_df).select("page_id", "text")), expected
    )


def test_removes_notice_repeated_in_most_articles(spark):
    rows = [
        (
            n,
            "//news.example",
            f"<article><p>{random_text(n, 20)}{'<p>Tell a friend.' * (n < 7)}",
        )
        for n in range(10)
    ]
    result_df = extract_main_text(make_corpus_df(spark, rows, DDL)).select(
        "page_id", "text"
    )
    assert_same_rows(rows_of(result_df), [(n, random_text(n, 20)) for n in range(10)])


def test_preserves_frequent_paragraph_between_unique_paragraphs(spark):
    texts = [
        f"Title {n}\nThe story with the number {n}\nQuoted by all.\nThe end of story {n}"
        for n in range(6000)
    ]
    rows = [
        (n, "//news.example", f"<article><h1>{text}".replace("\n", "</h1><p>"))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        rows_of(
            extract_main_text(make_corpus_df(spark, rows, DDL)).select(
                "page_id", "text"
            )
        ),
        enumerate(texts),
    )


@pytest.mark.parametrize("container", ["article", "div"])
def test_preserves_full_text_of_near_duplicate_articles(spark, container):
    endings = {
        "short": lambda n: f"Updated {n}",
        "long": lambda n: random_text(10 + n, 40),
    }
    rows, expected = [], []
    for host, n in ((host, n) for host in endings for n in range(4)):
        paragraphs = [*(random_text(seed, 20) for seed in range(5)), endings[host](n)]
        rows.append(
            (
                n,
                f"//{host}.example",
                f"<{container}><h1>Title</h1><p>{'<p>'.join(paragraphs)}",
            )
        )
        expected.append((n, "\n".join(["Title", *paragraphs])))
    assert_same_rows(
        rows_of(
            extract_main_text(make_corpus_df(spark, rows, DDL)).select(
                "page_id", "text"
            )
        ),
        expected,
    )


def test_query_removes_only_blocks_repeated_on_at_least_four_pages_per_host(
    spark, tmp_path
):
    rng, pages = random.Random(1), []
    for n in range(150):
        blocks = [
            (rng.choice(["k", "social-wall"]), f"Box {int(rng.expovariate(0.2))}")
            for _ in range(3)
        ]
        pages.append((n, f"host{int(rng.expovariate(0.4))}", blocks))
    counts = Counter(
        (host, block) for _, host, blocks in pages for block in set(blocks)
    )
    rows, expected = [], []
    for n, host, blocks in pages:
        top, middle, bottom = (
            f"<div class={css_class}>{text}</div>" for css_class, text in blocks
        )
        rows.append(
            (
                n,
                f"//{host}/{n}",
                f"{top}<div><p>{random_text(n, 20)}</p>{middle}<p>{random_text(-n, 9)}</div>{bottom}",
            )
        )
        top, middle, bottom = (
            block[1] if counts[host, block] < 4 else None for block in blocks
        )
        expected.append(
            (
                n,
                "\n".join(
                    filter(
                        None,
                        [top, random_text(n, 20), middle, random_text(-n, 9), bottom],
                    )
                ),
            )
        )
    assert min(counts.values()) < 4 <= max(counts.values())
    make_corpus_df(spark, rows, DDL).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        rows_of(
            queries.html_extraction(spark, str(tmp_path)).select("page_id", "text")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(extract_main_text(make_corpus_df(spark, [], DDL))) == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page["page_id"], extract_article(page["html"]))
        for page in records(sample_dir, "pages")
    ]
    result_df = queries.html_extraction(spark, sample_dir).select(
        "page_id", "text", "n_chars"
    )
    assert_same_rows(
        rows_of(result_df), [(page_id, text, len(text)) for page_id, text in expected]
    )
