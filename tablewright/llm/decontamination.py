"""Detect benchmark questions in a corpus, including copies with changed numbers, names and units.

Items and documents are split into hashed token windows, in both literal and template form. A Bloom filter
of item windows drops nearly all non-matching windows before the shuffle, and the rest are joined on hash.
Windows at the same document-to-item offset form an alignment, which counts only if its slots are
consistent: a value repeated in the item must repeat in the document, and distinct names must stay distinct.

Windows shared by many items, such as an instruction, do not identify any one item. They are filtered out
before the join, so its size does not grow as documents times items.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.batches import with_arrow_columns
from tablewright.llm.bloom import build_bloom_filter, may_contain
from tablewright.llm.documents import DOC_KEY, pack_rows, text_or_empty, unpack_rows
from tablewright.llm.templates import NAME, WORD, MembershipTest
from tablewright.llm.token_windows import (
    FORMULA,
    ITEM_WINDOWS_SCHEMA,
    SPELLINGS_SCHEMA,
    TEMPLATE,
    WINDOWS_SCHEMA,
    item_windows,
    spellings,
    text_windows,
)
from tablewright.operators.joins import GROUP_COUNT_COL, GroupLookup, join_lookup
from tablewright.scratch import materialize, persist_with_metrics, stage

FILTER_WORDS_PER_WINDOW = 4
# 32 MiB. A more saturated filter lets more false positives reach the join, but does not affect the result.
MAX_FILTER_WORDS = 1 << 22
VOCABULARY_FILTER_WORDS = 1 << 16
ITEM_KEY = ("item_id", "item_hash")
PAIR_KEY = (*DOC_KEY, *ITEM_KEY)
# An item below both thresholds, such as "none of the above", would match unrelated texts as a substring of a line.
MIN_ITEM_TOKENS, MIN_ITEM_CHARS = 5, 20


def _build_common_word_filter(items: DataFrame) -> MembershipTest:
    """Build a filter of capitalised benchmark words that also occur in lower case: sentence starters, not names."""
    words = with_arrow_columns(
        items, spellings, [text_or_empty()], SPELLINGS_SCHEMA
    ).select(inline("spellings"))
    common_words = (
        words.groupBy("hash").agg(bit_or("cases").alias("cases")).where("cases = 3")
    )
    return partial(
        may_contain, build_bloom_filter(common_words, "hash", VOCABULARY_FILTER_WORDS)
    )


def _select_distinctive_windows(
    windows: DataFrame, max_items: int, min_distinctive_tokens: int
) -> DataFrame:
    """Select the windows to search for, with ``common`` listing item tokens shared by over ``max_items`` items.

    An item with too few distinctive tokens is matched in full instead.
    """
    is_full_item = size("types") == col("n_tokens")
    n_items = count_distinct("item_hash").alias("n_items")
    item_counts = windows.groupBy("hash").agg(
        n_items, count("*").alias(GROUP_COUNT_COL)
    )
    frequent, n_frequent = persist_with_metrics(
        materialize, item_counts.where(col("n_items") > max_items), count("*")
    )
    if n_frequent:
        windows = join_lookup(windows, frequent, ["hash"], null_matters=False)
        key = ["item_hash", "reading"]
        is_common = col("n_items").isNotNull() & ~is_full_item
        positions = when(
            is_common, expr("sequence(position, position + size(types) - 1)")
        )
        common = array_distinct(flatten(collect_set(positions))).alias("common")
        windows = join_lookup(
            windows,
            windows.groupBy(key).agg(common, count("*").alias(GROUP_COUNT_COL)),
            key,
        )
    else:
        windows = windows.withColumns(
            {"n_items": lit(None), "common": array().cast("array<int>")}
        )
    needs_full_match = (size("common") > 0) & (
        col("n_tokens") - size("common") < min_distinctive_tokens
    )
    is_fallback = col("head").isNotNull() & (col("reading") != FORMULA)
    selected = windows.where(
        when(is_full_item, ~is_fallback | needs_full_match).otherwise(
            col("n_items").isNull() & ~needs_full_match
        )
    )
    return selected.withColumn(
        "common", when(is_full_item, array()).otherwise(col("common"))
    )


def _build_window_index(windows: DataFrame) -> DataFrame:
    """Build an inverted index from ``hash`` to ``items``, keeping only the first item for each template."""
    item = struct(
        *ITEM_KEY,
        *("position", "values", "continues"),
        expr("n_tokens - size(common) AS n_tokens"),
        expr(
            "transform(types, (type, place) -> NOT array_contains(common, position + place)) AS is_own"
        ),
    )
    dedup_key = when(col("reading") >= TEMPLATE, col("form")).otherwise(
        xxhash64(*ITEM_KEY)
    )
    return (
        windows.groupBy(
            "hash",
            "head",
            "reading",
            size("types").alias("length"),
            "position",
            dedup_key,
        )
        .agg(F.min(item).alias("item"))
        .groupBy("hash", "head", "reading", "length")
        .agg(collect_list("item").alias("items"))
    )


def _join_matching_windows(
    rows: DataFrame, index: DataFrame, is_common_word: MembershipTest
) -> DataFrame:
    """Join document windows to item windows on hash, returning the item side in the ``item`` struct."""
    shape = struct("reading", col("head").isNotNull(), "length")
    index, n_windows, shapes = persist_with_metrics(
        stage, index, count("*"), collect_set(shape)
    )
    hashes = index.select(explode(array_compact(array("hash", "head"))).alias("hash"))
    bloom_filter = build_bloom_filter(
        hashes, "hash", min(FILTER_WORDS_PER_WINDOW * n_windows + 1, MAX_FILTER_WORDS)
    )

    scan = partial(
        text_windows,
        sorted(map(tuple, shapes)),
        is_common_word,
        partial(may_contain, bloom_filter),
    )
    hits = stage(
        with_arrow_columns(rows, scan, [text_or_empty()], WINDOWS_SCHEMA).select(
            *DOC_KEY, inline("windows")
        )
    )
    lookup = index.select("hash", "items").join(
        hits.groupBy("hash").agg(count("*").alias(GROUP_COUNT_COL)), "hash"
    )
    shared = join_lookup(
        hits, lookup, ["hash"], "inner", null_matters=False
    ).withColumn("item", explode("items"))
    return shared.select("*", "item.item_id", "item.item_hash")


def _alignments(shared: DataFrame) -> DataFrame:
    """Aggregate the matched distinctive tokens and slot statistics for each document, item and offset."""
    key = [*PAIR_KEY, "reading", "item_tokens", "offset"]
    token = expr(
        "struct(item.position + place AS number, item.continues[place] AS continues)"
    )
    tokens = (
        shared.withColumns(
            {
                "item_tokens": col("item.n_tokens"),
                "offset": expr("position - item.position"),
            }
        )
        .select("*", posexplode("types").alias("place", "type"))
        .groupBy(
            *key,
            "type",
            when(expr("item.is_own[place]"), token).alias("token"),
            expr("item.values[place]").alias("item_value"),
            expr("values[place]").alias("value"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    is_slot = col("type") != WORD
    is_name = col("type") == NAME

    def count_distinct_if(condition: Column, *col_names: str) -> Column:
        return size(collect_set(when(condition, xxhash64(*col_names))))

    n_split_values = count_distinct_if(
        is_slot, "item_value", "value"
    ) - count_distinct_if(is_slot, "item_value")
    n_merged_names = count_distinct_if(
        is_name, "item_value", "value"
    ) - count_distinct_if(is_name, "value")
    return tokens.groupBy(key).agg(
        collect_set("token").alias("tokens"),
        count_if(is_slot).alias("n_slots"),
        count_if(col("item_value") != col("value")).alias("n_changed"),
        (n_split_values + n_merged_names).alias("n_conflicts"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    max_conflict_share: float = 0.2,
    max_items_per_window: int = 10,
    min_item_tokens: int = MIN_ITEM_TOKENS,
    min_item_chars: int = MIN_ITEM_CHARS,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each text.

    An alignment counts if its conflicts are at most ``max_conflict_share`` of its slots. A document
    matches an item if their shared windows of ``window`` tokens cover ``min_tokens`` of the item's tokens
    or a ``min_coverage`` fraction of them. An item shorter than a window must match in full. An item with
    too few non-slot words for template windows is matched in full, allowing different numbers and units,
    if it spans ``min_item_chars`` characters and has three words or operators.

    Tokens in a window shared by more than ``max_items_per_window`` distinct items are excluded from both
    coverage and item length, and an item with fewer than ``min_item_tokens`` remaining must match in full.
    An item with fewer than ``min_item_tokens`` total tokens and fewer than ``min_item_chars`` characters
    must match an entire line, ignoring case and spacing. For these token thresholds, a Chinese or Japanese
    character that follows another counts as half a token.

    Each match has the ``item_id``, the ``coverage``, ``n_changed_slots`` (0 for a verbatim copy) and the
    ``start`` and ``end`` of the passage as 0-based code point offsets. Ties in coverage go to the literal
    match. When items differ only in their slots, a copy with new values matches the lowest id.

    Texts are never truncated, duplicate rows get the same result, and empty input gives empty output.
    Null and empty texts are never flagged, nor is any text if the benchmark is empty; null and blank items
    match nothing. A duplicate item is listed once, and a null id is listed as null.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError(f"min_item_tokens must lie between 1 and the window, {window}")
    items = benchmark.select("item_id", xxhash64("text").alias("item_hash"), "text")
    is_common_word = _build_common_word_filter(items)
    make_windows = partial(
        item_windows, window, min_item_tokens, min_item_chars, is_common_word
    )
    windows = with_arrow_columns(
        items, make_windows, [text_or_empty()], ITEM_WINDOWS_SCHEMA
    ).select(*ITEM_KEY, inline("windows"))
    index = _build_window_index(
        _select_distinctive_windows(
            stage(windows), max_items_per_window, min_item_tokens
        )
    )
    rows = pack_rows(docs)
    n_weighted_tokens = (
        size("covered")
        - size(F.filter("covered", lambda token: token["continues"])) / 2
    )
    candidates = (
        _alignments(_join_matching_windows(rows, index, is_common_word))
        .where(col("n_conflicts") <= max_conflict_share * col("n_slots"))
        .groupBy(*PAIR_KEY, "reading", "item_tokens")
        .agg(
            array_distinct(flatten(collect_set("tokens"))).alias("covered"),
            F.max("n_changed").alias("n_changed_slots"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .withColumn("coverage", size("covered") / col("item_tokens"))
        .where((n_weighted_tokens >= min_tokens) | (col("coverage") >= min_coverage))
    )
    match = struct("item_id", "coverage", "n_changed_slots", "start", "end")
    matches_by_doc = (
        candidates.groupBy(*PAIR_KEY)
        .agg(max_by(match, struct("coverage", -col("reading"))).alias("match"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    result_cols = {
        "contaminated": col("matches").isNotNull(),
        "matches": coalesce("matches", array()),
    }
    return unpack_rows(
        GroupLookup(matches_by_doc, DOC_KEY).join_sparse(rows), result_cols
    )
