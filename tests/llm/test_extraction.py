"""Tests for main text extraction, which strips markup, boilerplate and site templates from a page."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm.extraction import extract_main_text
from beatbook.llm.markup import PageParser
from beatbook.llm.suffixes import max_shared_page_count, build_suffix_array
from tests.helpers import bag, create_df
from tests.llm.helpers import generate_words, with_conflicting_columns

# All test pages are synthetic. This template has no tags or classes that identify its boilerplate.
NON_SEMANTIC_TEMPLATE = """<div>Welcome to the {site} gazette, bringing you the stories that matter since 1902</div>
<div>Skip ahead</div><p>{0}</p><div>Paid message</div><p>{1}</p>
<div>Page built in {number} ms by the {site} press, which reserves all rights in everything that it prints</div>"""


def run_extraction(spark, rows, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows).repartition(3)
    )
    result = extract_main_text(pages_df, **options).collect()
    assert all(row.n_chars == len(row.text) for row in result)
    return bag((row.page_id, row.text) for row in result)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c --><p>a &amp; b&#33;",
            ["a & b!"],
        ),
        (
            "<P>one\n\t t<b>w</b>o <br>three<p><b>open<p>1 < 2 &lt;i&gt;",
            ["one two", "three", "open", "1 < 2 <i>"],
        ),
        (
            "<nav>n</nav><header>h</header>text<aside>s</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<p class='ad'>x<p title='a > b'>kept<div id=cookieNotice>x</div><p hidden>x",
            ["kept"],
        ),
        (
            "x<main>y<article><header><h1>T</h1></header><p>z<div class=comments><p>c</div></article></main>",
            ["T", "z"],
        ),
        (
            "<form><div class='has-sidebar'><article>a<form>f</form></article></div></form>",
            ["a"],
        ),
        (
            "<div>story</div><section id=comments><article>c</article></section>",
            ["story"],
        ),
        (
            "<li><a href=/>Home</a><li class=share>s<li>see <a href=/>this</a> page",
            ["see this page"],
        ),
        ("</div>stray</span> end<p>cut <a href='", ["stray end", "cut"]),
        ("kept<script>never closed", ["kept"]),
    ],
)
def test_parses_html_like_a_browser(html, expected):
    assert [block.text for block in PageParser().blocks(html)] == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<a b='", "<!--", "<", "<script>", "&"]
)
def test_parses_pathological_html_in_linear_time(piece):
    assert PageParser().blocks("<p>kept</p>" + piece * 100_000)[0].text == "kept"


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), max_size=6), st.integers(1, 5)
)
def test_suffix_array_matches_brute_force(streams, ngram_size):
    tokens = sum(streams, [])
    page_ids = [page_id for page_id, stream in enumerate(streams) for _ in stream]
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )

    ngrams_by_page = [
        [stream[i : i + ngram_size] for i in range(len(stream) - ngram_size + 1)]
        for stream in streams
    ]
    expected = [
        max(
            (
                sum(ngram in other_ngrams for other_ngrams in ngrams_by_page)
                for ngram in page_ngrams[max(i - ngram_size + 1, 0) : i + 1]
            ),
            default=0,
        )
        for stream, page_ngrams in zip(streams, ngrams_by_page)
        for i in range(len(stream))
    ]
    assert (
        max_shared_page_count(
            np.array(tokens, np.uint64), np.array(page_ids, np.int64), ngram_size
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("shard_pages", [256, 32])
def test_detects_non_semantic_template_from_repeated_text(
    spark, nothing_broadcast, shard_pages
):
    rng, rows, expected = random.Random(4), [], []
    for page_id, site in enumerate(["big"] * 200 + ["small"] * 3):
        paragraphs = [
            " ".join(generate_words(rng, rng.randrange(1, 40))) for _ in range(2)
        ]
        url = f"https://{site.upper() if page_id % 2 else site}.example:80/{page_id}"
        rows.append(
            (
                page_id,
                url,
                NON_SEMANTIC_TEMPLATE.format(*paragraphs, site=site, number=page_id),
            )
        )
        expected.append((page_id, "\n".join(paragraphs)))
    assert run_extraction(spark, rows, shard_pages=shard_pages) == bag(expected)


@pytest.mark.parametrize("shard_pages", [256, 8, 1])
def test_counts_repeats_per_host_regardless_of_sharding(spark, shard_pages):
    rng, pages = random.Random(7), []
    notice, rare_line = (" ".join(generate_words(rng, 12)) for _ in range(2))
    for page_id in range(40):
        advert, article = (" ".join(generate_words(rng, length)) for length in (9, 50))
        html = (
            f"<div class=a>{advert}</div><div>Paid message</div><p>{article}"
            + f"<div>{notice}</div>" * (page_id < 11)
        )
        pages.append(("site", html, article))
    # This line is on two distinct pages per host. Duplicates (even with different markup) and other hosts don't count.
    for site in ("small", "small", "other", "other"):
        article = " ".join(generate_words(rng, 50))
        pages += [
            (
                site,
                f"<p class={css_class}>{article}<div>{rare_line}</div>",
                f"{article}\n{rare_line}",
            )
            for css_class in "aaabc"
        ]
    rows = [
        (page_id, f"//{site}/{page_id}", html)
        for page_id, (site, html, _) in enumerate(pages)
    ]
    assert run_extraction(spark, rows, shard_pages=shard_pages) == bag(
        enumerate(text for *_, text in pages)
    )


def test_huge_page_does_not_affect_other_pages(spark):
    rng = random.Random(8)
    articles = [
        [" ".join(generate_words(rng, 30)) for _ in range(2)] for _ in range(15)
    ]
    rows = [
        (i, f"//site/{i}", NON_SEMANTIC_TEMPLATE.format(*article, site="a", number=i))
        for i, article in enumerate(articles)
    ]
    huge_page_df = spark.range(15, 16).selectExpr(
        "id", "'//site/huge'", "concat('huge<!--', repeat(string(id), 25000000))"
    )
    result_df = extract_main_text(
        create_df(spark, "page_id bigint, url string, html string", rows).union(
            huge_page_df
        )
    )
    assert bag(result_df.select("page_id", "text")) == bag(
        enumerate([*map("\n".join, articles), "huge"])
    )


def test_removes_non_semantic_adverts_and_comments_that_never_repeat(spark):
    rng, rows, expected = random.Random(6), [], []
    for page_id in range(20):
        title, advert, comment, *paragraphs = (
            " ".join(generate_words(rng, length)) for length in (4, 9, 25, 80, 30)
        )
        html = f"""<body class=n{page_id}><div class=a>{advert}</div><div>Paid message</div><h1>{title}</h1>
            <div>By our staff</div><div class=b{page_id}><p>{paragraphs[0]}<div>Read on below</div><p>{paragraphs[1]}</div>
            <h3>Your views</h3><div class=c><p>{comment}</div>"""
        rows.append((page_id, f"//site/{page_id}", html))
        expected.append((page_id, "\n".join([title, *paragraphs])))
    assert run_extraction(spark, rows) == bag(expected)


def test_duplicate_and_quoted_articles_are_not_treated_as_boilerplate(spark):
    rng = random.Random(5)
    article, quotation, boilerplate = (
        " ".join(generate_words(rng, length)) for length in (60, 15, 12)
    )
    pages_by_site = {
        "copies": [[article]] * 5,
        "near-copies": [[article, f"update {i}"] for i in range(5)],
        "quoting": [
            [" ".join(generate_words(rng, 60)), *[quotation] * (i < 4)]
            for i in range(10)
        ],
    }
    pages = [
        (site, blocks)
        for site, site_pages in pages_by_site.items()
        for blocks in site_pages
    ]
    rows = [
        (
            page_id,
            f"//{site}/{page_id}",
            "<article><p>"
            + "<p>".join([*blocks, *[boilerplate] * (site == "quoting")]),
        )
        for page_id, (site, blocks) in enumerate(pages)
    ]
    assert run_extraction(spark, rows) == bag(
        (page_id, "\n".join(blocks)) for page_id, (_, blocks) in enumerate(pages)
    )


def assert_single_host_extraction(spark, pages):
    rows = [
        (page_id, f"//site/{page_id}", html) for page_id, (html, _) in enumerate(pages)
    ]
    assert run_extraction(spark, rows) == bag(
        enumerate("\n".join(blocks) for _, blocks in pages)
    )


@pytest.mark.parametrize("sections", [6, 50])
def test_removes_all_non_semantic_templates_on_large_host(spark, sections):
    rng, pages = random.Random(9), []
    menus, footers, offers = (
        [" ".join(generate_words(rng, 12)) for _ in range(200)] for _ in range(3)
    )
    teaser, notice = (" ".join(generate_words(rng, 10)) for _ in range(2))
    for page_id in range(600):
        section = page_id % sections
        advert, *paragraphs = (
            " ".join(generate_words(rng, length)) for length in (9, 40, 20)
        )
        html = f"""<div class=s{chr(97 + section // 26)}{chr(97 + section % 26)}x>
            <div class=a>{advert}</div><div>{menus[section]}</div><p>{paragraphs[0]}
            {f"<div>{teaser}</div>" * (page_id < 60)}<p>{paragraphs[1]}{f"<p>{notice}" * (page_id >= 510)}
            <div>{offers[page_id // 3]}</div><div>{footers[section]}</div>"""
        pages.append((html, paragraphs))
    assert_single_host_extraction(spark, pages)


def test_removes_non_semantic_notices_found_in_some_articles_on_large_host(spark):
    rng, pages = random.Random(10), []
    notice, info_box, quotation = (" ".join(generate_words(rng, 12)) for _ in range(3))
    for page_id in range(300):
        article = " ".join(generate_words(rng, 60))
        quotes = [quotation] * (page_id % 60 == 0)
        html = "<blockquote>".join(
            [
                f"<article>{f'<div>{info_box}</div>' * (page_id % 10 == 0)}<p>{article}",
                *quotes,
            ]
        )
        pages.append(
            (
                f"{html}</blockquote>" + f"<p>{notice}" * (page_id < 120),
                [article, *quotes],
            )
        )
    assert_single_host_extraction(spark, pages)


def test_keeps_quotations_and_duplicate_articles_in_non_semantic_pages(spark):
    rng, articles = random.Random(11), []
    quotation, syndicated_text = (
        " ".join(generate_words(rng, length)) for length in (15, 60)
    )
    for i in range(100):
        first, last = (" ".join(generate_words(rng, 15)) for _ in range(2))
        articles += [[first, *[quotation] * (i < 5), last]] * (4 if i >= 50 else 1)
    articles += [[syndicated_text, f"update {i}"] for i in range(30)]
    template = "<div class=a>{}</div><div>Paid message</div><p>{}"
    pages = [
        (template.format(" ".join(generate_words(rng, 9)), "<p>".join(blocks)), blocks)
        for blocks in articles
    ]
    assert_single_host_extraction(spark, pages)


def test_returns_text_for_every_edge_case_row(spark):
    many_lines = [f"line {i} 😀" for i in range(30_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "?", "é"),
        (4, "a", "<p>x"),
        (4, "a", "<p>x"),
        (5, "b", "<p>".join(many_lines)),
    ]
    assert run_extraction(spark, rows) == bag(
        [(1, ""), (2, ""), (None, "é"), (4, "x"), (4, "x"), (5, "\n".join(many_lines))]
    )
    assert run_extraction(spark, rows[:1]) == bag([(1, "")])
    assert not run_extraction(spark, [])
