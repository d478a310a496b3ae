"""Tests for main text extraction on synthetic pages that the decision tree was not trained on."""

import random
import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashgauge.llm.html_blocks import page_blocks
from crashgauge.llm.labelled_pages import LABELLED_PAGES
from crashgauge.llm.main_text import (
    fit_block_tree,
    build_labelled_blocks,
    extract_main_text,
    extract_text_blocks,
)
from crashgauge.llm.queries import page_texts
from crashgauge.session import create_small_dataframe
from tests.llm.corpus import (
    collect_rows_by_id,
    get_executed_plan,
    generate_text,
    read_table_rows,
)

A = generate_text(1, 45)
B = generate_text(2, 60)
C = generate_text(3, 35)
MENU_HTML = "".join(f"<li><a href=/{n}>item {n}</a>" for n in range(5))
MARKUP_FRAGMENTS = [
    *"<>/=\"' !-&#;x\n",
    "<p>",
    "</p>",
    "<a ",
    "</a>",
    "<!--",
    "script",
    "<svg>",
    "<li>",
]

LAYOUTS = {
    f"<header>{C}</header><nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{A}<p>Yes.<h2>Then</h2><p>{B}</article>"
    f"<aside>{C}</aside><footer>{C}</footer>": ["Title", A, "Yes.", "Then", B],
    f"<div class='cookie-bar'>{C}</div><main><p>{A}</p><div class=adSlot>{C}</div><p>{B}</p>"
    f"<form><label>{C}</label></form><div id=comments><article><p>{C}</p></article></div></main>": [
        A,
        B,
    ],
    f"<body class=header-fixed><div class='page has-sidebar'><div class=entry-content><p>{A}<p>So.<ul>{MENU_HTML}</ul></div>"
    f"<div class=sidebar>{C}</div></div>": [A, "So."],
    f"<ul>{MENU_HTML}</ul><div>{A}</div><div>{B}</div><ul>{MENU_HTML}</ul><div>Made in 1999</div>": [
        A,
        B,
    ],
    f"<form><nav>{MENU_HTML}</nav><main><p>{A} <a href=/x>link</a></p><p hidden>{C}</p></main></form>": [
        f"{A} link"
    ],
    f"<nav>{MENU_HTML}</nav><footer>{C}</footer>": [],
    f"<div>Buy now</div><article><header><h1>{C}</h1></header><p>As told in <a>our report</a> today.</article>": [
        C,
        "As told in our report today.",
    ],
    f"<ul>{MENU_HTML}</ul><p>{A}<p>Short.<p>Shorter.<p>{B}<p>End.<ul>{MENU_HTML}</ul>": [
        A,
        "Short.",
        "Shorter.",
        B,
        "End.",
    ],
    f"<p>{B}</p>": [B],
    "<article><p>One": ["One"],
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(build_labelled_blocks(spark))


def pages(spark, html_pages):
    return create_small_dataframe(
        spark, enumerate(html_pages), "page_id bigint, html string"
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;&amp;lt;</p>",
            ["a&b <p> é😀 &lt;"],
        ),
        ("<P> a\n\t b<BR>c</P>un<b>bro</b><!-- <p>x</p> -->ken", ["a b c", "unbroken"]),
        (
            '<script>let end = "</p>";</script><style>p{}</style><title>t</title><p title="a>b">x',
            ["x"],
        ),
        (
            "<p>a <button>Go</button><svg><title/><text>no</text></svg><svg/>b</p>1 < 2",
            ["a b", "1 < 2"],
        ),
        ("<![strange[ x ]]><?xml y?><p>cut <a href='/", ["cut"]),
        ("<p>a</p><script>never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_parses_markup_into_flat_blocks(page, texts):
    assert [block.text for block in page_blocks(page)] == texts


@trials(database=None, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_normalised_blocks(fragments):
    for block in page_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


@pytest.mark.parametrize(
    "piece",
    ["<a ", '<a b="', "<!--", "<div>", "<b>x</i>", "<script ", "<script/>", "<p a=b "],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    page_blocks(piece * 100_000)
    assert time.process_time() - start < 5


def test_blocks_include_neighbour_features(spark):
    blocks_df = extract_text_blocks(
        pages(spark, ["<p><a>one</a><p>two words<p>aa <a>b</a> c"])
    ).orderBy("block_no")
    features_df = blocks_df.select(
        "previous_words",
        "previous_link_density",
        "words",
        "next_words",
        "next_link_density",
    )
    assert features_df.collect() == [
        (0, 0, 1, 2, 0),
        (1, 1, 2, 3, 0.25),
        (2, 0, 3, 0, 0),
    ]


def test_extracts_articles_from_unseen_layouts(spark, tree, tiny_batches):
    actual = collect_rows_by_id(
        extract_main_text(pages(spark, LAYOUTS).coalesce(1), tree), "page_id"
    )
    assert [actual[n]["text"] for n in range(len(LAYOUTS))] == [
        "\n\n".join(blocks) for blocks in LAYOUTS.values()
    ]


def test_extracts_article_nested_in_boilerplate(spark, tree):
    article = f"<h1>Title</h1><p>{A}<p>Yes.<form>{C}</form><p>{B}"
    comments = f"<div id=comments><article><p>{C} {C} {C} {C}</article></div>"
    html_pages = [
        f"<form><nav>{MENU_HTML}</nav><article>{article}</article>{comments}<footer>{C}</footer></form>",
        f"<form><div class=menu>{MENU_HTML}</div><div id=content>{article}</div></form>",
        f"<div class='layout sidebar-left'><article>{article}</article><div class=sidebar>{C}</div></div>{comments}",
        f"<div class=header><ul>{MENU_HTML}</ul><article>{article}</article><footer>{C}</footer>",
    ]
    assert [
        row["text"]
        for row in extract_main_text(pages(spark, html_pages), tree).collect()
    ] == [f"Title\n\n{A}\n\nYes.\n\n{B}"] * len(html_pages)


@pytest.mark.parametrize(
    "page",
    [
        f"<article><p>{A}</article><aside><article><h1>Also</h1><p>{B} {C}</article></aside>",
        f"<header><div class=content><h1>Site</h1></div></header><div>{A}</div>",
        f"<div>{A}</div><div id=comments><article><p>{B} {C}</article></div>",
        f"<div id=topnav>{C}</div><div class=commentary>{A}</div><ol class=commentlist>{B}</ol><p id=sitefooter>{C}",
    ],
    ids=["teaser", "site name", "long comment", "names run together"],
)
def test_flags_boilerplate_adjacent_to_article(page):
    assert [block.text for block in page_blocks(page) if not block.furniture_share] == [
        A
    ]


def test_unambiguous_markup_overrides_length_and_neighbour_features(spark, tree):
    rng, expected = random.Random(1), {}

    def generate_texts():
        return [
            generate_text(rng.random(), rng.choice([1, 2, 5, 12, 25, 90]))
            for _ in range(rng.randrange(4))
        ]

    def generate_boilerplate():
        wrappers = [
            "<aside>{}</aside>",
            "<div class=ad>{}</div>",
            "<li><a href=/>{}</a></li>",
            "<form>{}</form>",
        ]
        return "".join(rng.choice(wrappers).format(text) for text in generate_texts())

    for _ in range(1000):
        blocks = generate_texts()
        article = "".join(f"<p>{block}</p>{generate_boilerplate()}" for block in blocks)
        expected[
            f"{generate_boilerplate()}<article>{article}</article>{generate_boilerplate()}"
        ] = "\n\n".join(blocks)
    assert [
        text
        for _, text in sorted(extract_main_text(pages(spark, expected), tree).collect())
    ] == list(expected.values())


def test_training_labels_determine_extracted_blocks(spark):
    footers_only = [
        re.sub("<footer>(<p>)?", r"\g<0>¶", page.replace("¶", ""))
        for page in LABELLED_PAGES
    ]
    tree = fit_block_tree(build_labelled_blocks(spark, footers_only))
    assert "Town Hall" in {
        row["text"]
        for row in extract_main_text(pages(spark, LABELLED_PAGES), tree).collect()
    }


def test_stored_page_text_matches_article_element(spark, medium_dir):
    actual = collect_rows_by_id(page_texts(spark, medium_dir), "page_id")
    stored_pages = read_table_rows(medium_dir, "pages")
    assert len(actual) == len(stored_pages)
    for page in stored_pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            unescape(re.sub("<[^>]*>", " ", part)).split()
            for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


def test_preserves_edge_case_rows_without_shuffle(spark, tree):
    long_html = "<article>" + f"<p>{C}" * 25_000
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, f"<p>{B}"),
        (2, f"<p>{B}"),
        (3, long_html),
    ]
    pages_df = create_small_dataframe(spark, rows, "page_id bigint, html string")
    conflicting_df = pages_df.withColumns(
        {
            name: F.lit(7)
            for name in ("text", "page", "block_no", "prediction", "blocks")
        }
    )
    result_df = extract_main_text(
        conflicting_df, tree, keep=["page_id", "page", "prediction"]
    )
    expected_texts = ["", "", "", B, B, "\n\n".join([C] * 25_000)]
    assert result_df.collect() == [
        (row[0], 7, 7, text) for row, text in zip(rows, expected_texts, strict=True)
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert extract_main_text(pages_df.limit(0), tree).collect() == []
