"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.crf import (
    CrfSequence,
    CrfModel,
    fit_crf,
    compute_pairwise_marginals,
)
from nightledger.llm.labelled_pages import build_labelled_pages
from nightledger.llm.main_text import extract_main_text, fit_main_text
from nightledger.llm.page_blocks import Page
from tests.llm.corpora import add_conflicting_columns

PAGE_SCHEMA = "page_id long, html string"

TITLE = "The river rises again"
BODY_PARAGRAPHS = [
    "After a week of rain the river left its bed on Monday, and the lower town had to be cleared before nightfall.",
    "Nobody was hurt.",
    "The council says that the new dyke, which was promised six years ago, will now be built. Work is to begin in May.",
    "Until then, sandbags can be fetched from the yard behind the school, where volunteers fill them every evening.",
]
TEMPLATE_VALUES = {
    "title": TITLE,
    "first": f"<p>{BODY_PARAGRAPHS[0]}</p><p>{BODY_PARAGRAPHS[1]}</p>",
    "rest": f"<p>{BODY_PARAGRAPHS[2].replace('new dyke', '<a href=/dyke>new dyke</a>')}<p>{BODY_PARAGRAPHS[3]}",
    "lines": "<br><br>".join(BODY_PARAGRAPHS),
    "links": "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport and games</a></li></ul>",
    "said": "<p>I have lived here for forty years and I have never seen anything like it. Somebody should resign.</p>",
    "pitch": "Dry cellars all year round with our pumps. Order today and save a third.",
    "notice": "This site stores small files on your device. By going on you agree to that.",
    "legal": "Copyright 2020 The Valley Courier. Printed and published in the valley.",
}
PAGE_TEMPLATES = [
    "<header><h1>Courier</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1></header>{first}"
    "<aside>{pitch}</aside>{rest}</article><section id=comments><h2>2 comments</h2><article>{said}</article>"
    "<article>{said}</article></section></main><aside><h3>About</h3>{said}</aside><footer><p>{legal}</p></footer>",
    "<body class='post has-sidebar'><div id=cookieBar>{notice}<button>OK</button></div><div id=topNav>{links}</div>"
    "<div class='wrap with-ads'><div class=entry-content><h1>{title}</h1>{first}<div class=ad-inline>{pitch}</div>"
    "{rest}</div><div class=comments-area>{said}{said}{said}{said}{said}{said}</div></div><div id=footer>{legal}</div>",
    "<div class=a1>{links}</div><div class=b2>{notice}</div><div class=c3><div class=d4><h1>{title}</h1>{first}{rest}"
    "</div><div class=e5><div class=f6><b>ann</b>{said}</div><div class=f6><b>bo</b>{said}</div></div></div>"
    "<div class=g7>{legal}</div>",
    "<TABLE><TR><TD>{links}<TD><H1>{title}</H1>{lines}</TABLE><CENTER><FONT size=1>&copy; {legal}</FONT></CENTER>",
    "<nav>{links}</nav><main><h1>{title}</h1>{first}<form><p>{pitch}</p><label>Mail</label><input></form>{rest}</main>"
    "<footer>{legal}</footer>",
    "<nav>{links}</nav><h1>{title}</h1>{first}{rest}<footer>{legal}</footer>",
    "<h1>{title}</h1>{first}{rest}",
    "<div role=navigation>{links}</div><article><h1>{title}</h1>{first}<p hidden>{notice}</p>{rest}"
    "<div class=comment>{said}</div><footer>{links}</footer></article>",
]


@pytest.fixture(scope="module")
def model(spark, sample_export):
    return fit_main_text(
        build_labelled_pages(
            queries.read_table(spark, sample_export, "pages").filter("page_id % 2 = 0")
        )
    )


def extract_texts(spark, model, pages):
    df = spark.createDataFrame(list(enumerate(pages)), PAGE_SCHEMA)
    return [
        row.text for row in extract_main_text(df, model).orderBy("page_id").collect()
    ]


def get_expected_article_text(page):
    blocks = re.split(
        r"</?(?:h1|p|br)>",
        re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#x41;&#66; \n\t <b>c</b>d</p> e<br>f",
            ["a &amp; b AB cd", "e", "f"],
        ),
        (
            "<title>t</title><style>p{}</style>a<script>'</p><p>x'</script>b<!-- <p>c -->",
            ["ab"],
        ),
        (
            "<ul><li>a<li>b</ul></div></b><p title='>'>1 < 2 &copy",
            ["a", "b", "1 < 2 ©"],
        ),
        (
            "<div>a<noscript><div>x</div></div>b<svg/>c<select><option>y</select>",
            ["a", "bc"],
        ),
        ("<![unknown[ x ]]><p>a<a href='cut", ["a"]),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep nesting"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
    ],
)
def test_parses_html_into_leaf_blocks(page, blocks):
    assert [block.text for block in Page(page).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        emissions, transitions = rng.normal(size=length), rng.normal(size=(2, 2, 2))
        transition_types = rng.integers(2, size=length)
        scores = transitions[transition_types] + emissions[:, None, None] * [0, 1]
        paths = {
            labels: (range(length), (0, *labels[:-1]), labels)
            for labels in product([0, 1], repeat=length)
        }
        path_weights = {
            labels: np.exp(scores[path].sum()) for labels, path in paths.items()
        }

        model = CrfModel(
            {str(position): value for position, value in enumerate(emissions.tolist())},
            transitions.tolist(),
        )
        assert tuple(
            model.decode(
                CrfSequence(
                    [[str(position)] for position in range(length)], transition_types
                )
            )
        ) == max(path_weights, key=path_weights.get)
        expected = np.zeros_like(scores)
        for labels, path in paths.items():
            expected[path] += path_weights[labels] / sum(path_weights.values())
        batch_marginals = compute_pairwise_marginals(
            np.concatenate([scores, scores]), np.array([length, length])
        )
        assert batch_marginals == pytest.approx(np.concatenate([expected, expected]))


def test_crf_infers_ambiguous_labels_from_neighbours():
    sequences = [
        CrfSequence([[first_feature], ["unclear"], ["unclear"]], [1, 0, 0])
        for first_feature in ("prose", "links")
    ] * 20
    model = fit_crf(sequences, [[True] * 3, [False] * 3] * 20, step_kinds=2)
    assert [model.decode(sequence) for sequence in sequences[:2]] == [
        [True] * 3,
        [False] * 3,
    ]


def test_extracts_text_from_held_out_pages(spark, model, sample_export):
    pages_df = queries.read_table(spark, sample_export, "pages").filter(
        "page_id % 2 = 1"
    )
    rows = extract_main_text(pages_df, model).collect()
    assert [row.text for row in rows] == [
        get_expected_article_text(row.html) for row in rows
    ]


@pytest.mark.parametrize("layout", PAGE_TEMPLATES, ids=range(len(PAGE_TEMPLATES)))
def test_extracts_text_from_handwritten_layouts(spark, model, layout):
    assert extract_texts(spark, model, [layout.format(**TEMPLATE_VALUES)]) == [
        "\n".join([TITLE, *BODY_PARAGRAPHS])
    ]


def test_long_article_is_not_truncated(spark, model):
    page = PAGE_TEMPLATES[0].format(
        **TEMPLATE_VALUES | {"rest": TEMPLATE_VALUES["rest"] * 10_000}
    )
    assert extract_texts(spark, model, [page]) == [
        "\n".join([TITLE, *BODY_PARAGRAPHS[:2], *BODY_PARAGRAPHS[2:] * 10_000])
    ]


def test_returns_empty_text_for_pages_without_an_article(spark, model):
    pages = [
        None,
        "",
        "<html></html>",
        "<nav>{links}</nav><footer>{legal}</footer>".format(**TEMPLATE_VALUES),
    ]
    assert extract_texts(spark, model, pages) == [""] * 4


def test_preserves_columns_and_duplicate_rows(spark):
    page = PAGE_TEMPLATES[0].format(**TEMPLATE_VALUES)
    df = add_conflicting_columns(
        spark.createDataFrame(
            [(None, page), (None, page), (1, None), (2, "<p>")], PAGE_SCHEMA
        )
    )
    rows = extract_main_text(df, fit_main_text(build_labelled_pages(df))).collect()
    assert (
        sorted(row.text for row in rows)
        == [""] * 2 + ["\n".join([TITLE, *BODY_PARAGRAPHS])] * 2
    )
    assert {row.order for row in rows} == {"mine"}


def test_handles_empty_table(spark):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert (
        extract_main_text(
            empty_df, fit_main_text(build_labelled_pages(empty_df))
        ).collect()
        == []
    )


def test_html_extraction_query_extracts_every_page(spark, sample_export):
    pages = (
        queries.read_table(spark, sample_export, "pages").orderBy("page_id").collect()
    )
    expected = [
        (
            page.page_id,
            page.url,
            get_expected_article_text(page.html),
            len(get_expected_article_text(page.html)),
        )
        for page in pages
    ]
    assert (
        queries.html_extraction(spark, sample_export).orderBy("page_id").collect()
        == expected
    )
