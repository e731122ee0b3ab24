"""Tests for HTML main text extraction. All pages, including user comments and malformed markup, are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.building import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm.html_extraction import (
    gaussian_smoothing,
    in_upper_cluster,
    with_main_text,
)
from tidewick.llm.kernels.html_lines import extract_lines

SCHEMA = "page_id STRING, html STRING"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
REMARK = generate_text(3, 70)
BODY = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>No.</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n{FIRST}\nPart\nNo.\n{SECOND}\nEnd."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
    + "</ul>"
)

PAGES = {
    "semantic": (
        f'<title>T</title><script>var a="</p>";</script><style>p{{}}</style><header>Site</header><nav>{MENU}</nav>'
        f'<!-- x --><div class="ad">{REMARK}</div><article>{BODY}</article><aside>{REMARK}</aside><footer>c</footer>',
        TEXT,
    ),
    "named": (
        f'<body class="sidebar"><div class="has-sidebar"><div id="cookieNotice">{REMARK}</div><div>{BODY}</div>'
        f'<div class="user_comments"><article><p>{REMARK * 9}</p></article></div><form><p>{REMARK}</form></div>',
        TEXT,
    ),
    "ratios alone": (
        f"<div><span>My</span> <b>site</b>{MENU}</div><div>{BODY}</div><div><h3>More</h3>{MENU}</div><div>© us</div>",
        TEXT,
    ),
    "all in one form": (
        f"<form>{MENU}<article>{BODY}<form><p>{REMARK}</form></article><aside><article>{REMARK * 9}</article></form>",
        TEXT,
    ),
    "layout table": (f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table>", TEXT),
    "title above the body": (
        f"{MENU}<div><h1>Title</h1><div>{BODY.removeprefix('<h1>Title</h1>')}</div></div>",
        TEXT,
    ),
    "split body": (
        f"{MENU}<div><p>{FIRST}</p></div>{MENU}<div><p>{SECOND}</p></div>{MENU}",
        f"{FIRST}\n{SECOND}",
    ),
    "furniture inside": (
        f'<article><header><h1>Title</h1></header><p class="advert">Buy<p>{FIRST}<span class="share">Share</span>'
        "<div hidden>x</div><ul><li>one<li>two</ul><footer>Tags</footer></article>",
        f"Title\n{FIRST}\none\ntwo",
    ),
    "references": (
        "<p> a &amp;amp; b&#33;\n\t<b>c</b>d&nbsp;&lt;e&gt; <a>f</a> </p>",
        "a &amp; b! cd <e> f",
    ),
    "broken": (
        f"</div></p><![oops[ x ]]><article><p><b>{FIRST}<br><p>{SECOND}</i>",
        f"{FIRST}\n{SECOND}",
    ),
    "tiny": (
        f"<nav>{MENU}</nav><article><h1>A</h1><p>b</p></article><footer>{REMARK}</footer>",
        "A\nb",
    ),
    "long and deep": (
        "<div>" * 5000 + f"<p>{SECOND}" * 5000,
        "\n".join([SECOND] * 5000),
    ),
    "no markup": ("just words", "just words"),
    "only a menu": (MENU, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages_df = spark.createDataFrame(
        [(name, html) for name, (html, _) in PAGES.items()], SCHEMA
    )
    return dict(collect_sorted_tuples(with_main_text(pages_df), "page_id", "text"))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_smoothing_raises_short_line_between_long_lines_above_threshold(spark):
    ratios = [0.0, 0.0, 1.0, 0.0, 0.0, 5.0, 5.0, 1.0, 5.0, 5.0, 0.0, 0.0, 0.0]
    smoothed_df = spark.range(1).select(
        gaussian_smoothing(F.lit(ratios), 1.0).alias("values")
    )
    values, is_dense = smoothed_df.select(
        "values", in_upper_cluster(F.col("values"))
    ).first()
    kernel = np.exp(-(np.arange(-2, 3) ** 2) / 2)
    assert values[2:-2] == pytest.approx(
        np.convolve(ratios, kernel / kernel.sum(), "valid")
    )
    centroid = np.mean(values, where=is_dense)
    assert is_dense == [abs(value - centroid) < value for value in values]
    assert np.flatnonzero(is_dense).tolist() == [4, 5, 6, 7, 8, 9, 10]


@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ ]]> <!-- --> <? / p div a li br script x = " & &# ;'.split()
            + [" "]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    lines = extract_lines("".join(fragments))
    assert all(
        line["text"] and line["region"]["first"] <= i <= line["region"]["last"]
        for i, line in enumerate(lines)
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    pages_df = with_clashing_columns(
        spark.createDataFrame([(None, "<p>a</p>")] * 2, SCHEMA)
    ).withColumn("text", F.lit(1))
    assert collect_sorted_tuples(
        with_main_text(pages_df), "page_id", "text", "result"
    ) == sort_rows([(None, "a", "mine")] * 2)
    assert with_main_text(pages_df.limit(0)).collect() == []
