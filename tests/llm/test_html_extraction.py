"""Tests for HTML main-text extraction. All pages and URLs are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from plaudit.llm.corpus import read_corpus_table
from plaudit.llm.dom import TEXT_TAG, parse_page
from plaudit.llm.html_extraction import extract_main_text
from plaudit.llm.queries import page_texts
from plaudit.llm.tree_matching import match_trees
from tests.comparing import assert_rows
from tests.llm.corpora import prose, with_conflicting_columns
from tests.rows import make_df

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<P>1 &lt; 2 &amp;amp; 3 < 4 &eacute;&#x41;&#99999999999;</P>",
            ["1 < 2 &amp; 3 < 4 éA�"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c</p> -->a',
            ["a"],
        ),
        ('<p title="a>b" class=x>one<p>two</div></span>', ["one", "two"]),
        (
            "<nav>n</nav><header>h</header><aside>s</aside><form>f</form><footer>f</footer>a",
            ["a"],
        ),
        (
            '<div id="comments"><article>c</article></div><div class="cookie-bar">c</div><p class="lead">a</p>',
            ["a"],
        ),
        (
            '<p>a <span class="ad">b <span>c</span> d</span>e <button>f</button></p><p hidden>g</p>',
            ["a e"],
        ),
        (
            '<form><div class="has-sidebar"><article><header><h1>t</h1></header>a</article></div></form>',
            ["t", "a"],
        ),
        (
            "<ul><li class=a>one<li class=a>two</ul><table><tr><td>3<td>4</table>",
            ["one", "two", "3", "4"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>cut off <a href='x", ["cut off"]),
    ],
    ids=range(11),
)
def test_parse_page_extracts_text_blocks(page, blocks):
    assert [
        block for node in parse_page(page).walk() for block in node.blocks
    ] == blocks


def test_tree_matching_preserves_order_and_skips_inserted_node():
    left = parse_page("<div>menu</div><div><h1>a</h1>b</div><div>end</div>")
    right = parse_page(
        "<div>new</div><div>menu</div><div><h1>c</h1>d</div><div>end</div>"
    )
    _, pairs = match_trees(left, right)
    matched_texts = {
        left_node.blocks[0]: right_node.blocks[0]
        for left_node, right_node in pairs
        if left_node.blocks
    }
    assert matched_texts == {"menu": "menu", "a": "c", "b": "d", "end": "end"}


def reference_tree_match_score(left, right):
    """Compute the simple tree matching score by comparing every pair of children."""
    if left.label != right.label:
        return 0
    row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, [0]
        for i, right_child in enumerate(right.children):
            row.append(
                max(
                    row[i],
                    prev_row[i + 1],
                    prev_row[i] + reference_tree_match_score(left_child, right_child),
                )
            )
    return 1 + row[-1] + (left.label == TEXT_TAG and left.digest == right.digest)


def test_tree_matching_finds_optimal_score_on_random_pages():
    rng = random.Random(0)

    def generate_html(width):
        tags = rng.choices(["div", "div", "section"], k=rng.randint(0, width))
        text = rng.choice(["common", str(rng.randrange(60))])
        return (
            "".join(
                f"<{tag}>{generate_html(min(width - 1, 2))}</{tag}>" for tag in tags
            )
            or text
        )

    for width in [3, 50] * 100:
        left, right = parse_page(generate_html(width)), parse_page(generate_html(width))
        score, pairs = match_trees(left, right)
        assert score == reference_tree_match_score(left, right)
        left_to_right = dict(pairs)
        matched_nodes = [
            left_to_right[node] for node in left.walk() if node in left_to_right
        ]
        assert matched_nodes == [node for node in right.walk() if node in matched_nodes]


def test_extracts_article_regardless_of_page_size(spark):
    pages, expected = [], []
    for tag in ("article", "div"):
        for count in (140, 148, 149, 200, 3000):
            header, footer = (
                "".join(f"<div>{side} {i}</div>" for i in range(count))
                for side in ("top", "end")
            )
            for page_id in range(len(pages), len(pages) + 3):
                page = f"{header}<{tag}><h1>Title {page_id}</h1><p>{prose(page_id)}</p></{tag}>{footer}"
                pages.append((page_id, f"https://{tag}{count}.example/{page_id}", page))
                expected.append((page_id, f"Title {page_id}\n{prose(page_id)}"))
    assert_rows(
        extract_main_text(make_df(spark, pages, PAGES_SCHEMA)).drop("url"), expected
    )


@pytest.mark.parametrize("depth", [10, 99, 5000])
def test_removes_boilerplate_at_any_depth(depth):
    page = (
        f'{"<div>" * depth}<nav>menu</nav><div class="ad"><div>buy</div>now</div>'
        f'<span class="promo">{"<p>offer" * depth}</span>lead'
        "<form><article><header><h1>title</h1></header>story</article></form><footer>end</footer>"
    )
    assert [block for node in parse_page(page).walk() for block in node.blocks] == [
        "lead",
        "title",
        "story",
    ]


def test_learns_template_from_deeply_nested_pages(spark):
    pages = []
    for i in range(4):
        body = f"<div>Welcome</div><div><h1>Title {i}</h1>{prose(i)}</div>{'<div>Goodbye</div>' * (1 + i % 2)}"
        pages.append((i, f"https://deep.example/{i}", "<div>" * 5000 + body))
    expected = [(i, f"Title {i}\n{prose(i)}") for i in range(4)]
    assert_rows(
        extract_main_text(make_df(spark, pages, PAGES_SCHEMA)).drop("url"), expected
    )


def test_learns_host_template_without_semantic_markup(spark):
    """Without the host's template, a page with a short article would yield the long boilerplate text instead."""
    pages, expected = [], []
    for i in range(12):
        title, paragraphs = prose(i, 3), [
            prose(f"{i}-{j}", 5 if i == 3 else 30) for j in range(1 + i % 3)
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = (
            f"{'<div>Breaking news</div>' * (i % 2)}<div>Welcome to the site</div>"
            f"<div>{prose(f'offer {i}', 12)}</div>"
            f"<div><div><h1>{title}</h1>{body}<div>Tell your friends</div></div>"
            f"<div>{prose('about us', 300)}</div></div>"
        )
        pages.append((i, f"https://{'SITE' if i % 2 else 'site'}.example/{i}", page))
        expected.append((i, "\n".join([title, *paragraphs])))
    pages.append(
        (
            12,
            "https://alone.example/",
            f"<div><a href='/'>Home</a></div><div><p>{prose(0)}</p></div>",
        )
    )
    assert_rows(
        extract_main_text(make_df(spark, pages, PAGES_SCHEMA)).drop("url"),
        [*expected, (12, prose(0))],
    )


def test_extracts_exact_article_text_from_sample_pages(spark, archive):
    expected = []
    for page_id, url, page in read_corpus_table(spark, archive, "pages").collect():
        fragments = re.split(
            "</?(?:p|h1|br)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(fragment.replace("<b>", "")).split())
                    for fragment in fragments
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, archive), expected)


def test_wrapper_induction_finds_same_articles_without_semantic_markup(spark, archive):
    generic_html = F.regexp_replace(
        "html",
        r"<(/?)(?:article|aside|div|footer|form|header|main|nav)\b[^>]*>",
        "<$1div>",
    )
    pages_df = read_corpus_table(spark, archive, "pages")
    expected = [tuple(row) for row in extract_main_text(pages_df).collect()]
    assert_rows(extract_main_text(pages_df.withColumn("html", generic_html)), expected)


def test_handles_edge_case_rows(spark, broadcast_up_to):
    broadcast_up_to(1)
    lines = [f"line {i}" for i in range(50_000)]
    chunks = lines[:20_000], lines[20_000:]
    cases = [
        (0, "http://a.example/", None, ""),
        (1, "", "", ""),
        (2, None, "<script>only()</script>", ""),
        (None, None, "plain text", "plain text"),
        (3, "not an address", "<p>" + "<p>".join(lines), "\n".join(lines)),
        *[
            (
                8,
                "//wide.example",
                "".join(map("<div>{}</div>".format, chunk)),
                "\n".join(chunk),
            )
            for chunk in chunks
        ],
        *[
            (
                4,
                "http://copies.example/",
                "<div><h1>Same</h1><p>story</p></div>",
                "Same\nstory",
            )
        ]
        * 3,
        *[
            (
                i,
                "http://b.example/",
                f"<div>offer {i}</div><article>Same</article>",
                "Same",
            )
            for i in (5, 6, 7)
        ],
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_rows(extract_main_text(pages_df), [(*case[:2], case[3]) for case in cases])
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0
