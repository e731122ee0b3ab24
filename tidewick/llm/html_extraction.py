"""Main content extraction from web pages using text-to-tag ratios (Weninger et al., CETR, 2010).

The standard library's parser streams each page into lines, one per block. Column expressions then compute each line's
text-to-tag ratio, apply Gaussian smoothing, cluster the smoothed ratios to find a threshold, and select the regions
with lines above it. Whole regions are kept, so an article retains its headings and short paragraphs.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidewick.llm.expressions import let
from tidewick.llm.kernels.html_lines import extract_lines

REGION = pa.struct(
    {
        "first": pa.int32(),
        "last": pa.int32(),
        "chars": pa.int64(),
        "is_article": pa.bool_(),
    }
)
LINE = pa.struct(
    {
        "text": pa.string(),
        "plain_chars": pa.int64(),
        "tags": pa.int32(),
        "is_furniture": pa.bool_(),
        "is_title": pa.bool_(),
        "region": REGION,
    }
)

CLUSTERING_STEPS = 8

# An additional region is included if it has at least this fraction of the largest region's text.
MIN_REGION_SHARE = 0.4

# A line with a lower fraction of non-link text is kept only if it is an isolated line within content.
MIN_PLAIN_SHARE = 0.2

# Maximum number of lines by which a title may precede the content.
MAX_TITLE_DISTANCE = 3


def with_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text``: the main content of ``html``, without menus, headers, footers, sidebars, ads, forms or comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines; ``<br>`` ends a block. ``sigma`` is the smoothing width in lines. Null, empty or content-free pages yield
    empty text, and malformed markup is parsed on a best-effort basis. Each row is processed independently, including
    duplicates, and no shuffle is required.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(LINE)))
    def read_lines(html: pa.Array) -> pa.Array:
        return pa.array([extract_lines(page.as_py()) for page in html], pa.list_(LINE))

    def extract_text(lines: Column) -> Column:
        smoothed = let(
            F.transform(lines, _text_to_tag_ratio),
            lambda ratios: gaussian_smoothing(ratios, sigma),
        )
        return let(
            let(smoothed, in_upper_cluster),
            lambda is_dense: _extract_main_text(lines, is_dense),
        )

    return pages.withColumn("text", let(read_lines("html"), extract_text))


def gaussian_smoothing(values: Column, sigma: float) -> Column:
    """Smooth an array with a Gaussian kernel. Out-of-bounds neighbours take the value of the current element."""
    radius = math.ceil(2 * sigma)
    kernel = {
        offset: math.exp(-(offset**2) / (2 * sigma**2))
        for offset in range(-radius, radius + 1)
    }

    def weighted_mean(value: Column, i: Column) -> Column:
        terms = (
            weight * F.coalesce(F.get(values, i + offset), value)
            for offset, weight in kernel.items()
        )
        return sum(terms) / sum(kernel.values())

    return F.transform(values, weighted_mean)


def in_upper_cluster(values: Column) -> Column:
    """Flag values in the upper 2-means cluster. The lower centroid is fixed at 0 to keep content-only pages intact."""

    def update_threshold(threshold: Column, _: Column) -> Column:
        upper = F.filter(values, lambda value: value > threshold)
        return let(
            upper,
            lambda arr: F.try_divide(
                F.aggregate(arr, F.lit(0.0), lambda a, b: a + b), 2 * F.size(arr)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(CLUSTERING_STEPS)),
        F.lit(0.0),
        update_threshold,
        lambda threshold: F.transform(
            values, lambda value: F.coalesce(value > threshold, F.lit(False))
        ),
    )


def _text_to_tag_ratio(line: Column) -> Column:
    """Return a line's text-to-tag ratio, excluding link and boilerplate text.

    The ratio is log-scaled so that one long paragraph cannot dominate the threshold.
    """
    return F.log1p(line["plain_chars"] / F.greatest(line["tags"], F.lit(1)))


def _is_mostly_links(line: Column) -> Column:
    """Return whether a line consists almost entirely of link text."""
    return F.coalesce(
        line["plain_chars"] < MIN_PLAIN_SHARE * F.length(line["text"]), F.lit(False)
    )


def _extract_main_text(lines: Column, is_dense: Column) -> Column:
    """Extract the text from the first to the last large region with dense lines, using only articles if any exist."""

    def prefer_articles(regions: Column) -> Column:
        articles = F.filter(regions, lambda region: region["is_article"])
        return F.when(F.size(articles) > 0, articles).otherwise(regions)

    def drop_small_regions(regions: Column) -> Column:
        min_chars = MIN_REGION_SHARE * F.array_max(regions["chars"])
        return let(
            min_chars,
            lambda threshold: F.filter(
                regions, lambda region: region["chars"] >= threshold
            ),
        )

    def extract_span(first: Column, last: Column) -> Column:
        def is_content(line: Column, i: Column) -> Column:
            is_in_span = i.between(
                first - F.when(line["is_title"], MAX_TITLE_DISTANCE).otherwise(0), last
            )
            has_adjacent_links = _is_mostly_links(
                F.get(lines, i - 1)
            ) | _is_mostly_links(F.get(lines, i + 1))
            is_link_list = (
                _is_mostly_links(line)
                & ~line["is_title"]
                & (has_adjacent_links | ~is_dense[i])
            )
            return is_in_span & ~line["is_furniture"] & ~is_link_list

        return F.array_join(F.filter(lines, is_content)["text"], "\n")

    dense_regions = F.filter(
        lines, lambda line, i: is_dense[i] & (line["plain_chars"] > 0)
    )["region"]
    selected_regions = let(let(dense_regions, prefer_articles), drop_small_regions)
    span = let(
        selected_regions,
        lambda regions: F.array(
            F.array_min(regions["first"]), F.array_max(regions["last"])
        ),
    )
    return let(span, lambda bounds: extract_span(bounds[0], bounds[1]))
