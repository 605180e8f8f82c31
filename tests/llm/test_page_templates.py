"""The pages in this file are made up for the tests."""

import html
import re
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from eventlens.llm import queries
from eventlens.llm.page_blocks import Page
from eventlens.llm.page_regions import article_blocks
from eventlens.llm.page_templates import infer_templates, extract_main_text
from eventlens.llm.tables import read_corpus_table
from tests.llm.corpus import prose

PAGE_SCHEMA = "page_id long, url string, html string"
BODY = f"<h1>Title</h1><p>{prose(1, 30)}</p><p>{prose(2, 30)}</p>"
TEXT = f"Title\n{prose(1, 30)}\n{prose(2, 30)}"


def extract_texts(table, pages, host=None) -> list[str]:
    rows = [
        (n, f"https://{host or f'h{n}'}.example/{n}", page)
        for n, page in enumerate(pages)
    ]
    return [
        row.text
        for row in extract_main_text(table(PAGE_SCHEMA, *rows))
        .orderBy("page_id")
        .collect()
    ]


def make_non_semantic_page(page_number: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    promo = (
        "<div class=q><div>Today only: half price</div></div>"
        if page_number % 2
        else ""
    )
    return (
        f"<div class=a>{prose(50, 60)}</div><div class=b><div class=c>Posted by the editors</div>"
        f"{''.join(f'<p>{text}</p>' for text in paragraphs)}{promo}</div>"
        f"<div class=d>{prose(1000 + page_number, 12)}</div>"
    )


def test_extracts_single_pages_using_markup(table):
    filler = prose(3, 90)
    links = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    comment = f"<div><b>Someone</b><p>{filler}</div>"
    cases = {
        f"<header><h1>Site</h1></header><main>{BODY}</main><footer>{filler}</footer>": TEXT,
        f"{links}<div>{BODY}</div><div class='userComments'><p>{filler}</div>": TEXT,
        f"<article>{BODY}<div class=ad-slot>Buy</div><form>Name</form>{links}</article>": TEXT,
        f"<article>{BODY}</article><section id=comments><article>{filler}</article>": TEXT,
        f"<form><div class='page has-sidebar'><div>{BODY}</div><aside>{filler}</aside>": TEXT,
        f"<table><tr><td>{links}<td>{BODY}<tr><td>A closing line</table>": TEXT,
        f"<div>{BODY}<p hidden>No</p><div style='display: none'>No</div></div>": TEXT,
        f"<h1>Title</h1><div>By A.</div><div>{BODY.removeprefix('<h1>Title</h1>')}</div>": TEXT,
        "<article><header><h1>T</h1><p>By A.</header><p>x<br>y<ul><li>z</ul>": "T\nx\ny\nz",
        "<P title='a>b'> A&amp;B \n <B>c</B>d &lt;p&gt; &#x1F600; 1 < 2": "A&B cd <p> 😀 1 < 2",
        "<title>T</title><script>'</p><p>no'</script><!-- <p>no --><p>a<svg>no</svg>b": "ab",
        "<nav>Home</nav><article></article><footer>End</footer>": "",
        f"<div class=c1><p>{filler}</div><div class=c2>{BODY}</div><div class=c3>Bye</div>": TEXT,
        f"<div>{BODY}<p><a href=a>One</a> | <a href=b>Two</a></div><div>{comment * 9}</div>": TEXT,
        f"<article>{BODY}<h2 id=related-work>Related work</h2><p>x": f"{TEXT}\nRelated work\nx",
        "<p>a <span hidden>n<span>o</span>!</span>b <ins class='x adsbygoogle'>Buy</ins>c": "a b c",
        "<p>a <img class=ad><a href=/ad/hidden>b</a> <span class=comment>c</span>": "a b c",
        "plain text": "plain text",
    }
    assert dict(zip(cases, extract_texts(table, cases))) == cases


def test_template_removes_boilerplate_without_semantic_markup(table, tiny_broadcasts):
    articles = [[prose(10 * n + k, 25) for k in range(1 + n % 3)] for n in range(7)] + [
        ["Brief."]
    ]
    pages = [
        make_non_semantic_page(n, paragraphs) for n, paragraphs in enumerate(articles)
    ]
    assert extract_texts(table, pages, "one") == [
        "\n".join(paragraphs) for paragraphs in articles
    ]


def test_small_section_of_large_host_gets_separate_template(table, tiny_broadcasts):
    articles = [[prose(10 * n + k, 25) for k in range(1 + n % 3)] for n in range(8)]
    section_pages = [
        make_non_semantic_page(n, paragraphs) for n, paragraphs in enumerate(articles)
    ]
    other_texts = [prose(2000 + n, 20) for n in range(150)]
    pages = section_pages + [f"<article><p>{text}</article>" for text in other_texts]
    assert extract_texts(table, pages, "one") == [
        *map("\n".join, articles),
        *other_texts,
    ]


def test_tokens_with_equal_occurrence_vectors_form_nested_classes(table):
    pages = [
        make_non_semantic_page(n, [prose(10 * n + k, 5) for k in range(1 + n % 3)])
        for n in range(8)
    ]
    rows = [(n, "http://a.example/", page) for n, page in enumerate(pages * 2)]
    template = infer_templates(table(PAGE_SCHEMA, *rows)).collect()
    root_class = next(row.token_class for row in template if row.parent is None)

    def summarize_class(members) -> tuple:
        return len(members), sum(row.is_text for row in members), members[0].n_pages

    classes = defaultdict(list)
    for row in template:
        classes[row.token_class].append(row)
    # Expected classes: the paragraphs, the optional promo with its text, and the page layout
    # with two static texts.
    assert sorted(map(summarize_class, classes.values())) == [
        (1, 0, 8),
        (3, 1, 4),
        (7, 2, 8),
    ]
    assert {row.parent_class for row in template if row.position == 1} == {
        None,
        root_class,
    }


def test_preserves_text_repeated_in_paragraphs_or_near_duplicate_pages(table):
    articles = [
        ["Thank you.", *(prose(10 * n + k, 9) for k in range(n))] for n in range(5)
    ]
    pages = [
        f"<article><p>{'<p>'.join(paragraphs)}</article>" for paragraphs in articles
    ]
    assert extract_texts(table, pages, "one") == [
        "\n".join(paragraphs) for paragraphs in articles
    ]
    versions = [f"<article>{BODY}<p>Version {n}</article>" for n in range(5)]
    assert extract_texts(table, versions, "one") == [
        f"{TEXT}\nVersion {n}" for n in range(5)
    ]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" a", "<p>", "</p>", "<div", "<!--", "<svg>", "<style"]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        block.text.strip() for block in article_blocks(Page("".join(fragments)), {})
    )


def test_extraction_handles_edge_case_rows(table, with_clashes):
    long_text = prose(1, 100_000)
    rows = [(1, None, None), (None, "", ""), *[(2, "x", "<p>a")] * 4]
    rows += [
        (3, "x", "<div>" * 5000 + long_text + "</p>" * 5000),
        (4, "x", "<a b='" * 5000),
    ]
    pages_df = with_clashes(table(PAGE_SCHEMA, *rows), "text", "tokens")
    actual = Counter(
        (row.page_id, row.text) for row in extract_main_text(pages_df).collect()
    )
    assert actual == {
        (1, ""): 1,
        (None, ""): 1,
        (2, "a"): 4,
        (3, long_text): 1,
        (4, ""): 1,
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_sample_articles(spark, sample_dir):
    expected = {}
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row[0]: row[1:] for row in queries.page_texts(spark, sample_dir).collect()
    } == expected
