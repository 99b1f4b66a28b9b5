"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import time

import pytest
from pyspark.sql.functions import regexp_replace

from moodtape.llm import jobs
from moodtape.llm.extraction import MainTextExtractor, Split
from moodtape.llm.html_blocks import BlockFeatures, extract_text_blocks
from moodtape.llm.html_examples import generate_example_pages
from tests.builders import evaluate, create_df
from tests.compare import collect_rows, collect_sql_rows
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = (
    "The harbour opened on Monday after "
    + "a long and stormy winter that " * 6
    + "nobody will miss."
)
SECOND_PARAGRAPH = (
    "Boats came back one by one, " + "and the market filled again " * 7 + "by noon."
)
COMMENT = "I was there and " + "it was not like that at all " * 3
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "Sport")
    )
    + "</ul>"
)
ARTICLE_HTML = f"<h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}<h2>At noon</h2><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
ARTICLE_TEXT = f"Harbour opens\n{FIRST_PARAGRAPH}\nAt noon\n{SECOND_PARAGRAPH}\nYes."
ARTICLE_HTML_WITH_H2 = ARTICLE_HTML.replace("h1>", "h2>")

LAYOUTS = [
    f"<header><h1>Gazette</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}<aside>{COMMENT}</aside></article>"
    f"<section id=comments><article><p>{COMMENT * 9}</p></article></section></main><footer>{COMMENT}</footer>",
    f'<body class="has-sidebar"><div class="cookieBanner"><p>{COMMENT}</p></div><div class="post-body">{ARTICLE_HTML}'
    f'<div class="share-bar">Tell your friends</div></div><div class="sidebar"><p>{COMMENT}</p></div>',
    f"<form id=page><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><a href=/>Imprint</a> | <a href=/>Jobs</a></div></form>",
    f"<TABLE><TR><TD>{LINKS}<TD>{ARTICLE_HTML}<TR><TD>(c) The Gazette</TABLE>",
    f"<div class=a1>We use cookies. <a href=/>OK</a></div><div class=a2>{LINKS}</div><div class=a3>{ARTICLE_HTML}</div>"
    f"<div class=a4><h3>Comments</h3><div><a href=/>Kim</a><p>{COMMENT}</p></div></div><div>All rights reserved</div>",
    f"<article>{ARTICLE_HTML.replace('<p>Yes', f'<div class=ad>{LINKS}</div><p>Yes')}</article><div><p>{COMMENT * 5}</div>",
    ARTICLE_HTML,
    f"<header><h1>Gazette</h1></header><main><article class='post tag-social'>{ARTICLE_HTML_WITH_H2}</article></main>",
    f"<nav>{LINKS}</nav><div class='layout has-sidebar'><div>{ARTICLE_HTML_WITH_H2}</div><div class=sidebar>{COMMENT}</div></div>",
    f"<div class=sidebar-left><div role=main>{ARTICLE_HTML_WITH_H2}</div><div role=complementary>{COMMENT}</div></div>",
    f"<form><nav>{LINKS}</nav><article>{ARTICLE_HTML_WITH_H2}</article></form>",
    f"<article>{ARTICLE_HTML}</article><div><p>{COMMENT * 12}<p>{COMMENT * 12}</div>",
    f"<main>{ARTICLE_HTML}</main><div><p>{COMMENT * 12}<p>{COMMENT * 12}</div>",
    f"<article>{ARTICLE_HTML.replace('<h2>At noon</h2>', '<section><header><h2>At noon</h2><p>Updated</header>')}</article>",
    f"<article>{ARTICLE_HTML.replace('<h2>At noon', '<h2 id=market-share><a href=#market-share>At noon</a>')}</article>",
    f"<article>{ARTICLE_HTML}<section><article><p>{COMMENT}</article><article><p>{COMMENT}</article></section></article>",
    f"<article>{ARTICLE_HTML}<div><h3>2 Comments</h3><p>{COMMENT}<p>{COMMENT}</div></article>",
    f"<article>{ARTICLE_HTML}<ol class=commentlist><li>{COMMENT}</ol><p style='VISIBILITY: hidden'>{COMMENT}</article>",
    f"<nav>{LINKS}</nav><article class='post comments-open'>{ARTICLE_HTML_WITH_H2}</article>",
    f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><div class="article-body share-enabled">')}</div></article>",
    *(
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<section id={name}><h2>')}</section></article>"
        for name in ("side-effects", "binary-search", "social-history")
    ),
    f"<article>{ARTICLE_HTML}</article><article><h1>Next story</h1><p>{COMMENT}</article>",
    f"<main><article>{ARTICLE_HTML_WITH_H2}</article><article><h1>Next story</h1><p>{COMMENT}</article></main>",
    f"<article><header>{ARTICLE_HTML.replace('<h2>', '<p>By Kim Lee</header><h2>')}</article>",
    f"<article>{ARTICLE_HTML.replace('Boats ', 'Boats <span class=ad>Buy now</span>')}<ins class=adsbygoogle>Sale</ins>",
    f"<article>{ARTICLE_HTML}<div>More to read</div>{LINKS}<div class=share-on-air>Tell your friends</div></article>",
    f"<div class=cookie-law-info><p>{COMMENT}.</div><article>{ARTICLE_HTML}</article><div id=talk-comments><p>{COMMENT}.",
]

CHINESE = "港口在漫长的冬季之后于周一重新开放" * 4
FULL_TEXT_CASES = {
    f"<article>{ARTICLE_HTML}<p>See <a href=/r>the full report</a>.<p>{FIRST_PARAGRAPH}": f"{ARTICLE_TEXT}\nSee the full report.\n{FIRST_PARAGRAPH}",
    f"<article>{ARTICLE_HTML}<p>{CHINESE}<a href=/r>报告</a>{CHINESE}</article>": f"{ARTICLE_TEXT}\n{CHINESE}报告{CHINESE}",
    FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    "Only this": "Only this",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(generate_example_pages(spark))


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p> a<b>b</b>\n&nbsp;c<br>d<p>&amp;lt; &#233;&#xE9;&eacute; &nosuch;",
            ["ab c d", "&lt; ééé &nosuch;"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<div title="a>b">1 < 2 <3</div>x<hr>y<div hidden>z</div><svg><text>s</text></svg>',
            ["1 < 2 <3", "x", "y"],
        ),
        (
            "<div>a<div>b</div>c</div></p></div>d<svg/>e<p class='open",
            ["a", "b", "c", "de"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};<script>never closed", ["A\ufffd"]),
    ],
)
def test_extracts_text_blocks(html, expected):
    assert [text for text, _ in extract_text_blocks(html)] == expected


def test_block_features_include_neighbour_word_count_and_link_density():
    _, (_, middle_features), _ = extract_text_blocks(
        "<p><a href=x>one</a><p>one two <a href=x>three</a> four<p><a name=x>one two</a>"
    )
    assert middle_features[:6] == (4, 5 / 15, 1, 1.0, 2, 0.0)


@pytest.mark.parametrize(
    "piece",
    ["<a", "<!--", '<a b="', "<div>x", "</div>", "<b>x</i>", "<li><b>", "<a =", "&a"],
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_generalizes_to_unseen_layouts(spark, extractor):
    assert evaluate(spark, extractor.extract("value"), LAYOUTS) == [ARTICLE_TEXT] * len(
        LAYOUTS
    )


def test_preserves_inline_links_unsegmented_text_and_plain_text(spark, extractor):
    assert (
        evaluate(spark, extractor.extract("value"), list(FULL_TEXT_CASES) * 2)
        == list(FULL_TEXT_CASES.values()) * 2
    )


def evaluate_tree(
    tree: Split | bool, block: BlockFeatures, used_features: set[str]
) -> bool:
    while isinstance(tree, Split):
        used_features.add(tree.feature)
        tree = (
            tree.up_to if getattr(block, tree.feature) <= tree.threshold else tree.above
        )
    return tree


def test_matches_python_tree_traversal_and_uses_word_and_neighbour_features_in_articles(
    spark, extractor
):
    used_features = {True: set(), False: set()}
    for html, actual in collect_rows(
        generate_example_pages(spark, 150, seed=2).select(
            "html", extractor.extract("html")
        )
    ):
        expected_lines = (
            text
            for text, block in extract_text_blocks(html)
            if evaluate_tree(
                extractor.tree, block, used_features[block.in_core_article]
            )
        )
        assert actual == "\n".join(expected_lines)
    assert {"words", "link_density"} < used_features[True] and used_features[
        True
    ] & set(BlockFeatures._fields[2:6])


def test_preserves_lead_before_article_and_nested_articles(spark, extractor):
    pages = [
        f"<nav>{LINKS}</nav><div><h1>Harbour opens</h1><p>{SECOND_PARAGRAPH}</div><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
        f"<article><h1>Harbour opens</h1><article><p>{SECOND_PARAGRAPH}</article><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
    ]
    assert (
        evaluate(spark, extractor.extract("value"), pages)
        == [f"Harbour opens\n{SECOND_PARAGRAPH}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"]
        * 2
    )


@pytest.mark.parametrize("names", ["$0", '$1="zq"'])
def test_held_out_accuracy_with_and_without_class_and_id_names(spark, extractor, names):
    html = regexp_replace("html", '(class|id)="[^"]*"', names)
    pairs = collect_rows(
        generate_example_pages(spark, 150, seed=1).select(
            "text", extractor.extract(html)
        )
    )
    line_sets = [
        (set(expected.split("\n")), set(actual.split("\n")))
        for expected, actual in pairs
    ]
    intersection_size = sum(len(expected & actual) for expected, actual in line_sets)
    assert intersection_size > 0.9 * sum(
        len(expected | actual) for expected, actual in line_sets
    )


def test_handles_edge_case_pages(spark, extractor):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 12_000}"
    pages = [None, "", f"<nav>{LINKS}</nav><footer>{COMMENT}</footer>", long_page]
    assert evaluate(spark, extractor.extract("value"), pages) == [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 12_000),
    ]
    assert (
        create_df(spark, "html string", []).select(extractor.extract("html")).isEmpty()
    )


def test_fit_learns_tree_from_labels(spark):
    page = f"<p>{FIRST_PARAGRAPH}<p>short<p>{SECOND_PARAGRAPH}"

    def fit_and_extract(rows: list[tuple]) -> list[str]:
        train_df = with_conflicting_columns(
            create_df(spark, "html string, text string", rows)
        )
        return evaluate(spark, MainTextExtractor.fit(train_df).extract("value"), [page])

    assert fit_and_extract(
        [(page, "short"), (page, "short"), (page, None), (None, "")]
    ) == ["short"]
    assert fit_and_extract([]) == [f"{FIRST_PARAGRAPH}\nshort\n{SECOND_PARAGRAPH}"]
    assert fit_and_extract(
        [(page, "short"), (page, f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}")]
    ) == [f"{FIRST_PARAGRAPH}\nshort\n{SECOND_PARAGRAPH}"]


def test_page_texts_job_recovers_source_documents(spark, sample_dir):
    expected_sql = r"SELECT page_id, text FROM pages JOIN documents ON doc_id = regexp_extract(url, '/(\d+)', 1)::BIGINT"
    actual = collect_rows(
        jobs.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    for (_, document), (_, text, n_chars) in zip(
        collect_sql_rows(sample_dir, expected_sql), actual, strict=True
    ):
        headline, *paragraphs = text.split("\n")
        assert paragraphs == [
            " ".join(line.split()) for line in document.splitlines() if line.strip()
        ]
        assert paragraphs[0].startswith(headline) and n_chars == len(text)
