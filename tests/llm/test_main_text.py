"""Test main text extraction by page diffing on sites with known articles. All pages and URLs are synthetic."""

import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from railtide.llm.alignment import longest_common_subsequence
from railtide.llm.main_text import extract_main_text
from railtide.llm.markup import parse_page
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import sort_rows, get_executed_plan, prose

# Placeholders {0} to {5} hold site-wide boilerplate; named placeholders hold page-specific content.
LAYOUTS = {
    "semantic": """<header><h1>{0}</h1><nav><a href=/>{1}</a></nav></header><main><article><header><h1>{headline}</h1>
        </header>{paragraphs}<aside>{advert}</aside><div class=x>{2}</div><article><p>{comment}</article></article>
        </main><form><p>{3}<button>Send</button></form><footer>{4}</footer>""",
    "named": """<div class="page with-sidebar"><div id=siteHeader>{0}</div><div class=cookie-bar>{1}</div>
        <div class=post><h1>{headline}</h1><div class="ad-slot">{advert}</div>{paragraphs}</div></div>
        <div id=comments><p>{comment}</p></div>""",
    "unnamed": """<div class=a><div>{0}</div><div><a href=/x>{advert}</a></div></div><div class=b><div class=c>
        <h1>{headline}</h1></div><div class=d><div class=e><div>{1}</div><p>{advert}</div>{paragraphs}<p class=f>{2}
        </div><div class=g><h3>{3}</h3><div class=h><p>{comment}<p>{4}</div></div></div><div class=i><p>{5}</div>""",
    "flat": "<p>{0}<p>{5}<hr><h2>{headline}</h2>{paragraphs}<hr><p>{1}<p>{2}",
    "tabled": "<table><tr><td>{0}<br><br>{1}<td><h1>{headline}</h1>{paragraphs}<td>{5}<tr><td>{2}</table>",
    "in a form": "<form><div class=menu>{0}</div><div><h1>{headline}</h1>{paragraphs}</div><div>{1}</div></form>",
}


def generate_site_pages(layout, page_count, rng):
    """Yield (url, html, article) rows. The last boilerplate line is longer than any article."""
    boilerplate = [prose(rng, word_count) for word_count in (3, 8, 12, 2, 5, 400)]
    for page_index in range(page_count):
        headline, paragraphs = prose(rng, 6), [
            prose(rng, rng.randrange(15, 50)) for _ in range(rng.randrange(2, 6))
        ]
        page_fields = {
            "advert": prose(rng, 10),
            "comment": prose(rng, 20),
            "headline": headline,
        }
        body = LAYOUTS[layout].format(
            *boilerplate,
            paragraphs="".join(f"<p>{text}</p>" for text in paragraphs),
            **page_fields,
        )
        page = f"<html><head><title>{headline}</title><script>x = '<p>no</p>'</script></head><body>{body}"
        yield f"https://one.example/{layout}/{page_index}", page, "\n".join(
            [headline, *paragraphs]
        )


def make_pages_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("key", "range", "content", "text", "partner_id", "preceding", "a.b"),
        lit("extra"),
    )
    return (
        make_df(spark, rows, "page_id long, url string, html string")
        .repartition(3)
        .withColumns(conflicting_columns)
    )


@pytest.fixture(scope="module")
def sites():
    rng = random.Random(3)
    return [
        (page_id, *row)
        for page_id, row in enumerate(
            row for layout in LAYOUTS for row in generate_site_pages(layout, 12, rng)
        )
    ]


def test_extracts_articles_from_all_layouts(spark, sites):
    result = extract_main_text(make_pages_df(spark, [row[:3] for row in sites]))
    assert collect_sorted(result, "page_id", "url", "text") == [
        (page_id, url, text) for page_id, url, _, text in sites
    ]
    assert all(
        page_id // 12 == partner_id // 12
        for page_id, partner_id in collect_sorted(result, "page_id", "partner_id")
    )


def test_retains_unmarked_boilerplate_without_partner_page(spark, sites):
    flat_pages = [row for row in sites if "/flat/" in row[1]]
    unpaired_df = extract_main_text(
        make_pages_df(
            spark,
            [
                (page_id, f"http://host{page_id}/", page)
                for page_id, _, page, _ in flat_pages
            ],
        )
    )
    for (*_, article), (_, text, partner_id) in zip(
        flat_pages, collect_sorted(unpaired_df, "page_id", "text", "partner_id")
    ):
        assert partner_id is None and article in text and len(text) > len(article) + 400


def test_range_partitioning_preserves_results_and_splits_skewed_host(spark, sites):
    pages_df = make_pages_df(spark, [row[:3] for row in sites])
    single_range_df, multi_range_df = (
        extract_main_text(pages_df, ranges=range_count) for range_count in (1, 30)
    )
    assert collect_sorted(single_range_df) == collect_sorted(multi_range_df)
    assert (
        multi_range_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3
    )
    assert "Join" not in get_executed_plan(multi_range_df)


def test_versions_of_same_article_are_not_paired(spark, sites):
    (_, url, page, article), other_row = [row for row in sites if "/flat/" in row[1]][
        :2
    ]
    revised_page = page.replace("</p><hr>", "</p><p>An update.</p><hr>")
    url_variant = url.replace("https://one.example", "HTTP://ONE.example:80")
    rows = [
        (1, url, page),
        (2, f"{url}?from=feed", page),
        (3, f"{url_variant}?v=2#top", revised_page),
        other_row[:3],
    ]
    assert collect_sorted(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text", "partner_id"
    )[:3] == [
        (1, article, other_row[0]),
        (2, article, other_row[0]),
        (3, f"{article}\nAn update.", other_row[0]),
    ]


def test_retains_paragraph_quoted_by_two_articles(spark):
    layouts = [
        "<article><h1>{0}</h1><p>{0} at length.<p>Quoted.</article>",
        "<p>{0}<p>Quoted.<p>{0} at length.",
    ]
    rows = [
        (
            n,
            f"host{n // 2}/{n}",
            "<p>Home" + layouts[n // 2].format(f"Story {n}") + "<p>End",
        )
        for n in range(4)
    ]
    result = collect_sorted(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text", "n_shared"
    )
    assert result[1] == (1, "Story 1\nStory 1 at length.\nQuoted.", 2)
    assert result[2] == (2, "Story 2\nQuoted.\nStory 2 at length.", 2)


def test_retains_article_and_headline_inside_boilerplate_like_wrappers(spark):
    layouts = [
        "<article class='post tag-social category-search'><h2>Title</h2>{}</article>",
        "<div class='layout has-sidebar'><div><h2>Title</h2>{}</div><div class=sidebar><p>Beside</div></div>",
        "<form><div class=menu>Home</div><div><h2>Title</h2>{}</div></form>",
        "<div><div class=entry-header><h1>Title</h1></div><div class=entry-content>{}</div></div>",
        "<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{}</main>",
        "<div class=category-menu><p>All of the site's many categories, at length</div><div><h2>Title</h2>{}</div>",
    ]
    rows = [
        (n, None, layout.format("<p>The first part.<p>The second part."))
        for n, layout in enumerate(layouts)
    ]
    result = extract_main_text(
        make_pages_df(
            spark, [*rows, (9, None, "<form><h2>Join</h2><p>Get our letter.</form>")]
        )
    )
    article = "Title\nThe first part.\nThe second part."
    assert collect_sorted(result, "page_id", "text") == [
        *((n, article) for n in range(len(layouts))),
        (9, ""),
    ]


def test_handles_edge_cases(spark):
    lines = [f"Line {i}" for i in range(30_000)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "http://a/1", "<nav>Menu</nav><script>let a", ""),
        (None, None, "Plain &amp; simple", "Plain & simple"),
        (None, "not a url \0 at all", "<p>No id", "No id"),
        *[(4, "http://a/2", "<p>Sent three times", "Sent three times")] * 3,
        (4, "http://a/2", "<p>The same id", "The same id"),
        (
            -5,
            "http://b/long",
            "<div><p>".join(["", *lines]).replace("<div>", "<b>"),
            "\n".join(lines),
        ),
    ]
    result = extract_main_text(make_pages_df(spark, [case[:3] for case in cases]))
    assert collect_sorted(result, "page_id", "url", "text") == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<p>a<b>b</b>c \n\t d&nbsp;e</p>", ["abc d e"]),
        ("&lt;p&gt; &#233;&#x1F642; &amp;amp; &copy 1 < 2", ["<p> é🙂 &amp; © 1 < 2"]),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};",
            ["\ufffd A \ufffd"],
            id="long numbers",
        ),
        ("<script src=/a/>b</script>c<script src='d'/>e", ["ce"]),
        ("<p>a <span class=ad>b</span> <a class=sponsored href=/>c</a>", ["a c"]),
        ("a<br>b<br/> <br>c", ["a b", "c"]),
        ("<p title='>'>a<!-- <p>b --></p></span></div><P>c", ["a", "c"]),
        ("<style>p {}</style><SCRIPT>'</p>'</ScRiPt >a<noscript>b</noscript>", ["a"]),
        (
            "<p hidden>a<p style='DISPLAY: none'>b<p>c<svg><text>d</text></svg><button>e</button>",
            ["c"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d", ["a", "b", "c", "d"]),
        ("<b><div>a</b>b</div>c<p class='broken off", ["ab", "c"]),
    ],
)
def test_html_parsing_matches_browser_behavior(page, lines):
    assert [line.text for line in parse_page(page)[1]] == lines


@pytest.mark.parametrize(
    "unit",
    [
        "<div>a",
        "</b>",
        "<a href='",
        "<!--",
        "<",
        "<b><p>",
        "<script>",
        "<li><ul>",
        "<x a=",
    ],
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_page(unit * 50_000)
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <h1> <button> </button> <br> x < >".split()
        )
    )
)
def test_parses_arbitrary_tag_sequences(fragments):
    assert all(line.text for line in parse_page("".join(fragments))[1])


@given(
    st.lists(st.integers(0, 5), max_size=30), st.lists(st.integers(0, 6), max_size=30)
)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        previous_lengths, lengths = lengths, [0]
        for i, right_line in enumerate(right):
            lengths.append(
                previous_lengths[i] + 1
                if left_line == right_line
                else max(previous_lengths[i + 1], lengths[-1])
            )
    matched_indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(matched_indices) == lengths[-1] and matched_indices == sorted(
        set(matched_indices)
    )
    assert all(left[i] in right_iter for i in matched_indices)
