"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, the hashes are counted per host, and subtrees that recur across the
host's pages are removed. This handles content whose markup is missing or ambiguous. Boilerplate that is
too rare to detect by frequency, such as rotating ads, reader comments or the menu of a single-page host,
is removed only if its markup clearly identifies it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    xxhash64,
)

from tablewright.functions.columns import optimization_barrier
from tablewright.llm.batches import as_strings, with_arrow_columns
from tablewright.llm.documents import text_or_empty
from tablewright.llm.host_counts import filter_frequent_by_host
from tablewright.llm.html_outline import outline
from tablewright.llm.settled_rows import ROW_ID_COLUMNS, MaterializedRows

URL_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
)
OUTLINE_SCHEMA = """blocks array<string>, running array<boolean>,
    subtrees array<struct<hash: long, first: int, last: int, has_prose: boolean, article: long>>"""


def extract_host(url: Column) -> Column:
    """Return the lowercase host name, or null if the URL has none."""
    return nullif(lower(regexp_extract(url, URL_HOST_PATTERN, 1)), lit(""))


def _build_outlines(pages: pa.Array) -> list:
    return list(zip(*map(outline, as_strings(pages))))


def _remove_template_blocks(pages: DataFrame) -> DataFrame:
    """Add ``removed``, the indices of the dropped ``template`` blocks, and ``text``, the remaining content.

    A prose block is dropped only if it precedes the first non-template prose block or follows the last,
    and only if the page has more non-template prose than template prose.
    """
    indices = "transform(blocks, (block, number) -> number)"
    length_sql = "aggregate({}, 0L, (total, number) -> total + length(blocks[number]))"
    is_original = f"{length_sql.format('own')} > {length_sql.format('filter(template, number -> running[number])')}"
    protected_range = expr(
        f"IF({is_original}, array(array_min(own), array_max(own)), array(0, size(blocks)))"
    )
    return (
        pages.withColumn("template", coalesce("template", array().cast("array<int>")))
        .withColumn(
            "own",
            expr(
                f"filter(array_except({indices}, template), number -> running[number])"
            ),
        )
        .withColumn("guarded", optimization_barrier(protected_range))
        .withColumn(
            "removed",
            expr(
                "filter(template, n -> NOT running[n] OR n < guarded[0] OR n > guarded[1])"
            ),
        )
        .withColumn(
            "text",
            array_join(
                expr(f"transform(array_except({indices}, removed), n -> blocks[n])"),
                "\n",
            ),
        )
    )


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 4,
    min_share: float = 0.01,
    min_prose_share: float = 0.6,
    enough_pages: int = 100,
) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``), one line per block.

    A subtree counts as template if it appears on at least ``min_pages`` of its host's pages and reaches
    either the fraction ``min_share`` or the absolute count ``enough_pages``. The thresholds are low because
    each section of a site has its own menus. A subtree containing prose must also reach ``min_prose_share``,
    since articles quote one another, and even then is kept if it lies between a page's own paragraphs.
    Pages are counted once if the rest of their articles have the same two longest blocks, so duplicate
    rows, copies and updated versions do not cause an article to be removed.

    Returns ``page_id``, ``url``, ``text``, ``n_blocks`` (all visible blocks) and ``n_template_blocks``
    for every row; other columns are ignored, and empty input gives empty output. Pages are never
    truncated. Null or empty HTML gives empty text. A page whose URL is null or has no host is cleaned
    using only its markup.
    """
    parsed = MaterializedRows(
        with_arrow_columns(
            pages.select("page_id", "url", "html"),
            _build_outlines,
            [text_or_empty("html")],
            OUTLINE_SCHEMA,
        )
        .withColumns({"host": extract_host(col("url")), "article": xxhash64("blocks")})
        .drop("html")
    )
    pages_with_host = parsed.rows.where("host IS NOT NULL")
    subtrees = pages_with_host.select(*ROW_ID_COLUMNS, "host", inline("subtrees"))
    n_pages = col("n_documents")
    host_share = col("host_share")
    is_frequent = (host_share >= min_share) | (n_pages >= enough_pages)
    template_spans = (
        filter_frequent_by_host(
            pages_with_host, subtrees, col("article"), min_pages, is_frequent
        )
        .where(~col("has_prose") | (host_share >= min_prose_share))
        .select(*ROW_ID_COLUMNS, "first", "last")
    )
    template_blocks = array_distinct(
        flatten(collect_set(sequence("first", "last")))
    ).alias("template")
    cleaned = _remove_template_blocks(
        parsed.with_aggregates(template_spans, template_blocks)
    )
    counts = size("blocks").alias("n_blocks"), size("removed").alias(
        "n_template_blocks"
    )
    return cleaned.select("page_id", "url", "text", *counts)
