"""Tests for HTML main-text extraction. All pages are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.crf import LinearChainCRF, forward_backward
from tickloom.llm.dom import leaf_blocks
from tickloom.llm.html_extraction import extract_main_text, train_extractor

PAGE_SCHEMA = "page_id BIGINT, html STRING"
LABELLED_PAGE_SCHEMA = "html STRING, text STRING"
ONE, TWO, OTHER = (" ".join(generate_text(seed, 30).split()) for seed in range(3))
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Start", "Sport", "Wetter")
)
LAYOUTS = [
    f"""<!DOCTYPE html><title>Title | Site</title><style>p {{}}</style><script>x="</p>"</script>
    <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div class="cookie-bar">{OTHER}</div>
    <main><article><h1>Title</h1><p><b>{ONE}<br><div class="ad-slot">{OTHER}</div><p>No.<p>{TWO}
    <form><p>{OTHER}<button>Send</button></form><div id="comments"><p>{OTHER}</p></div></article>
    <aside><article><p>{OTHER}</p></article></aside></main><footer>&copy; {OTHER}""",
    f"""<body class="has-sidebar"><div id="topNav"><ul>{LINKS}</ul></div><div class="entry-content">
    <h2 id="search">Title</h2><p>{ONE}</p><p>No.</p><p>{TWO}</p></div><div class="sidebar">
    <div class="content">{OTHER}</div></div><div class="comment"><p>{OTHER}</p></div></body>""",
    f"""<ul>{LINKS}</ul><H1>Title</H1><P>{ONE}<P>No.<P>{TWO}<ul>{LINKS}</ul><p>&copy; 2020 Site""",
    f"""<form id="page"><p>{OTHER}</p><article><header><h1>Title</h1></header><p>{ONE}</p>
    <ul><li>No.</ul><p hidden>{OTHER}</p><blockquote>{TWO}</blockquote></article></form>""",
    f"""<form><div class="content-sidebar-wrap"><div class="story"><h1>Title</h1><p>{ONE}<p>No.
    <p>{TWO}</div><div class="sidebar">{OTHER}</div></div><p>{OTHER}</form>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(create_partitioned_df(spark, [], PAGE_SCHEMA))


def test_handles_unseen_layouts_and_edge_cases(spark, model):
    cases = [
        *((1, page, f"Title\n{ONE}\nNo.\n{TWO}") for page in LAYOUTS * 2),
        (None, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}</nav><footer>{ONE}</footer>", ""),
        (4, "plain words", "plain words"),
        (5, "<article>" + f"<p>{ONE}" * 5000, "\n".join([ONE] * 5000)),
    ]
    pages = with_conflicting_columns(
        create_partitioned_df(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    )
    for extractor in (model, train_extractor(pages)):
        result_df = pages.select("page_id", extract_main_text("html", extractor))
        assert row_multiset(result_df) == row_multiset(
            [(page_id, text) for page_id, _, text in cases]
        )
    assert (
        create_partitioned_df(spark, [], PAGE_SCHEMA)
        .select(extract_main_text("html", model))
        .collect()
        == []
    )


def test_learns_site_specific_boilerplate_from_labelled_pages(spark, model):
    def make_page(seed: int) -> tuple[str, str]:
        text = " ".join(generate_text(seed, 20).split())
        return (
            f"<article><p>{text}</p><center>{OTHER}</center><p>{TWO}</p>",
            f"{text}\n{TWO}",
        )

    train_df = create_partitioned_df(
        spark, [make_page(seed) for seed in range(10, 40)], LABELLED_PAGE_SCHEMA
    )
    site_model = train_extractor(train_df, text_col="text")
    test_df = create_partitioned_df(spark, [make_page(99)], LABELLED_PAGE_SCHEMA)
    row = test_df.select(
        "text", extract_main_text("html", site_model), extract_main_text("html", model)
    ).first()
    assert row[0] == row[1] != row[2]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p> a\n b&nbsp;<i>c</i>d<br>e </p>f", ["a b cd e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; &am 1 < 2", ["<p> &amp; é😀 &am 1 < 2"]),
        (
            "<a title='>'>a</a><!-- <p>b --></x>c<svg><text>d</text></svg><!-- open",
            ["ac"],
        ),
        ("a<script>never closed", ["a"]),
        ("a<p class='cut", ["a"]),
        ("&#" + "1" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_leaf_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        scores, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
        paths = np.array(list(product((0, 1), repeat=6)))
        path_weights = np.exp(
            [
                path @ scores + sum(transitions[p] for p in pairwise(path))
                for path in paths
            ]
        )
        crf = LinearChainCRF(dict(zip("abcdef", scores)), transitions)
        assert (
            crf.decode(["ab", "", "abcdef"])[2].tolist()
            == paths[path_weights.argmax()].tolist()
        )
        marginals, _ = forward_backward(scores, transitions, np.arange(1, 6)[:, None])
        assert marginals == pytest.approx(path_weights @ paths / path_weights.sum())
