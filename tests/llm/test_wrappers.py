import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartilha.llm.dom import align_trees, parse_page
from cartilha.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_article_blocks(seed: int) -> list[str]:
    return [
        make_text(5, seed),
        *[make_text(40, 100 * seed + n) for n in range(1, 2 + seed % 3)],
    ]


def render_article_html(blocks: list[str]) -> str:
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def make_unlabelled_page(seed: int) -> str:
    """Build a page whose boilerplate can only be identified by comparison with other pages."""
    optional_div = f'<div class="z">{make_text(4, -seed)}</div>' * (seed % 4 == 0)
    return (
        f'<div class="a">{make_text(300, 7777)}</div>{optional_div}'
        f'<div class="b"><a href="/x">{make_text(200, 5000 + seed)}</a></div>'
        f'<div id="c{seed}">{render_article_html(make_article_blocks(seed))}<div class="d">Tell your friends</div></div>'
        f'<div class="e">Visitor {seed}</div>'
    )


def make_labelled_page(seed: int) -> str:
    """Build a page with semantic markup, no fixed text, and comments longer than its article."""
    filler = make_text(60, 9000 + seed)
    return (
        f'<title>{filler}</title><script>let p = "</p>{filler}"</script><header>{filler}</header>'
        f'<nav>{filler}</nav><div class="cookieNotice">{filler}</div><div class="page has-sidebar">'
        f'<main><article>{render_article_html(make_article_blocks(seed))}<div class="ad">{filler}</div></article>'
        f'<section id="comments"><article><p>{filler * 9}</article></section></main>'
        f"<aside>{filler}</aside></div><form><p>{filler}</p></form><footer>{filler}</footer>"
    )


def extract_texts_by_page(pages_df, wrappers=None) -> dict[int, str]:
    return dict(collect_rows(extract_main_text(pages_df, wrappers), "page_id", "text"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;e </p>", ["a bc d e"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x41; &copy;", ["<p> &amp; éA ©"]),
        (
            "<p><b>one<br><p>two</p>three<ul><li>four<li>five",
            "one two three four five".split(),
        ),
        ("a<!-- <p>b --><style>p{}</style><svg><svg></svg>c</svg>d</div></p>", ["ad"]),
        ("<![if x]>a<![bad b>", ["a"]),
        ("<div><button><div>a</div>b</div>c", ["c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["space", "references", "unclosed", "hidden", "sections", "left open", "deep"],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ -- & &# ; p div li td svg a x = " 9 / '.split(" ")
        )
    )
)
def test_any_markup_parses_and_aligns_with_itself(fragments):
    root = parse_page("".join(fragments)).root
    assert len(align_trees(root, root)) == len(list(root.walk()))


def test_alignment_preserves_sibling_order_and_prefers_larger_subtree():
    first = parse_page("<h1></h1><h2></h2><div><ul><li></ul><p></div>").root
    second = parse_page("<div><ul><li></ul><p></div><h1></h1><h2></h2>").root
    assert {node.label for node, _ in align_trees(first, second)} == {
        "body",
        "div",
        "li",
        "p",
        "ul",
    }


def test_wrappers_are_induced_per_host(spark):
    rows = [
        (n, f"https://Plain.example/{n}", make_unlabelled_page(n)) for n in range(1, 13)
    ]
    rows += [
        (n, f"http://rich.example:80/{n}", make_labelled_page(n)) for n in range(13, 20)
    ]
    rows += [
        (20, "http://alone.example/", make_labelled_page(20)),
        (21, None, make_labelled_page(21)),
    ]
    rows += [(22, "https://plain.example/other-layout", make_labelled_page(22))]
    assert extract_texts_by_page(table(spark, PAGES_SCHEMA, *rows)) == {
        n: "\n".join(make_article_blocks(n)) for n, _, _ in rows
    }


def test_wrappers_generalise_to_unseen_pages(spark):
    rows = [(n, "http://plain.example/", make_unlabelled_page(n)) for n in range(1, 9)]
    wrappers = induce_wrappers(table(spark, PAGES_SCHEMA, *rows[:-1]))
    held_out_df = table(spark, PAGES_SCHEMA, rows[-1])
    assert (
        extract_texts_by_page(held_out_df, wrappers)
        == {8: "\n".join(make_article_blocks(8))}
        != extract_texts_by_page(held_out_df)
    )


def test_duplicate_articles_and_shared_paragraphs_are_not_treated_as_boilerplate(spark):
    def make_page_row(page_id: int, host: str, blocks: list[str]) -> tuple:
        return (
            page_id,
            f"http://{host}/",
            f"<nav>{page_id}</nav><div>{render_article_html(blocks)}</div>",
        )

    overlapping_articles = {
        n: [*make_article_blocks(n), "One line for all."] for n in range(1, 6)
    }
    duplicate_articles = dict.fromkeys(range(6, 11), make_article_blocks(6))
    rows = [
        make_page_row(n, "a.example", blocks)
        for n, blocks in overlapping_articles.items()
    ]
    rows += [
        make_page_row(n, "b.example", blocks)
        for n, blocks in duplicate_articles.items()
    ]
    expected = {
        n: "\n".join(blocks)
        for n, blocks in (overlapping_articles | duplicate_articles).items()
    }
    assert extract_texts_by_page(table(spark, PAGES_SCHEMA, *rows)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_article = [make_text(20, seed) for seed in range(5000)]
    cases = [
        (1, "http://a/", None, ""),
        (2, "", "", ""),
        (3, "http://a/", "<nav>only a menu</nav>", ""),
        (4, None, '<nav><a href="/">a link left open</nav><p>text', "text"),
        (None, "not a url", "bare text", "bare text"),
        *[(5, "http://b/", "<p>twice", "twice")] * 2,
        (6, "http://b/", render_article_html(long_article), "\n".join(long_article)),
    ]
    pages_df = table(spark, PAGES_SCHEMA, *[case[:3] for case in cases])
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "host", "text", "layout", "slots")
    )
    assert_rows_equal(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_main_text(table(spark, PAGES_SCHEMA)).collect() == []
