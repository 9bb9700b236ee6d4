from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crankline.llm import html_extraction
from crankline.llm.html_blocks import split_blocks
from tests.llm import corpus

MENU_HTML = '<ul><li><a href="/a">First</a><li><a href="/b">Second link</a></ul>'
HTML_FRAGMENTS = [
    " ",
    *"< </ > <! <![ <!-- --> & &# ; p a x script ' = <p> </p> <nav> </nav>".split(),
]
# Synthetic templates for the article container and the surrounding boilerplate.
CONTENT_TEMPLATES = [
    "<article>{}</article>",
    "<main>{}</main>",
    '<div class="post-body">{}</div>',
    "<main><article>{}</main>",
]
CONTENT_TEMPLATES += [
    '<form><div class="has-sidebar"><article class="comments-open">{}</article></div></form>'
]
BOILERPLATE_TEMPLATES = [
    "",
    MENU_HTML,
    "<nav>{}</nav>",
    "<header><h1>Site</h1>{}</header>",
    "<footer>{}</footer>",
    "<aside><article>{}</article></aside>",
    '<div class="ad">{}</div>',
    '<div id="cookieBanner"><p>{}</div>',
    '<section class="comments"><p>{}</p></section>',
    "<form><label>{}</label></form>",
    "<div>{}</div>",
    "<script>var end = '</p>{}'</script>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return html_extraction.train_tree(html_extraction.load_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = corpus.add_colliding_columns(
        corpus.create_df(
            spark, [(None, page) for page in pages], "text int, html string"
        )
    )
    rows = html_extraction.extract_main_text(pages_df, tree).collect()
    corpus.assert_colliding_columns_preserved(rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a<b>b</b> &amp;amp;\n&#233;&nbsp;c<br>d<p>e", ["ab &amp; é c d", "e"]),
        (
            "<title>t</title><style>p{}</style><!-- <p>c --><script>'</p>'</script>x",
            ["x"],
        ),
        (
            '<div hidden>a</div><p style="display: none">b</p><svg/><p>1 < 2</p></i>',
            ["1 < 2"],
        ),
        ("<table><tr><td>a<td>b</table>c<![odd]>", ["a", "b", "c"]),
        pytest.param(
            f"&#{'0' * 5_000}65; &#{'9' * 5_000};",
            ["A \ufffd"],
            id="endless references",
        ),
        ('<p>cut off <a href="/x', ["cut off"]),
    ],
)
def test_split_blocks_extracts_visible_text(html, expected):
    assert [block.text for block in split_blocks(html)] == expected


def test_link_density_is_fraction_of_characters_in_links():
    (block,) = split_blocks(
        '<p>one <a href="/">two <b>six</b></a> <a name="x">ten</a></p>'
    )
    assert (block.words, block.link_density) == (4, 0.5)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_split_blocks_handles_malformed_html(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(fragments))
    )


def test_extracts_only_article_text_from_unseen_layouts(spark, tree):
    pages, expected = [], []
    for seed, (wrapper, prefix, suffix) in enumerate(
        product(CONTENT_TEMPLATES, BOILERPLATE_TEMPLATES, BOILERPLATE_TEMPLATES)
    ):
        blocks = [
            corpus.generate_text(5 * seed + i, num_words)
            for i, num_words in enumerate((4, 60, 2, 25, 1 + seed % 9))
        ]
        article = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        boilerplate = corpus.generate_text(-seed, 1 + seed % 40)
        pages.append(
            prefix.format(boilerplate)
            + wrapper.format(article)
            + suffix.format(boilerplate)
        )
        expected.append(" ".join(" ".join(blocks).split()))
    assert extract_texts(spark, tree, pages) == expected


def test_classifies_by_word_count_and_link_density_without_semantic_markup(spark, tree):
    body = [" ".join(corpus.generate_text(seed, 50).split()) for seed in range(2)]
    page = f"{MENU_HTML}<div>{body[0]}</div><div>{body[1]}</div><div>See also</div>{MENU_HTML}"
    assert extract_texts(spark, tree, [page]) == [" ".join(body)]


def test_handles_empty_deeply_nested_and_long_pages_without_truncation(spark, tree):
    long_page = "<article>" + "<p>two words" * 30_000
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        "<div>" * 20_000 + "deep down",
        long_page,
        long_page,
    ]
    assert extract_texts(spark, tree, pages) == [
        "",
        "",
        "",
        "deep down",
        *[" ".join(["two words"] * 30_000)] * 2,
    ]


def test_decision_tree_learns_from_training_labels(spark):
    labelled_df = corpus.create_df(
        spark, [('<p><a href="/">¶link</a><p>plain text',)] * 2, "html string"
    )
    assert extract_texts(
        spark,
        html_extraction.train_tree(labelled_df),
        ['<p><a href="/">menu</a><p>an article'],
    ) == ["menu"]


def test_empty_input_returns_no_rows_without_shuffle(spark, tree):
    extracted_df = html_extraction.extract_main_text(
        corpus.create_df(spark, [], "html string"), tree
    )
    assert extracted_df.collect() == [] and "Exchange" not in corpus.get_executed_plan(
        extracted_df
    )
