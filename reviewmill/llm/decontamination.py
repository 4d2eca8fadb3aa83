"""Detect benchmark passages in training documents by winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003). In every
sequence of `span` words, the k-gram with the smallest hash is a fingerprint. Two texts that share such a sequence
select the same k-gram, so joining on fingerprints has no false negatives. Before the join, each hit is expanded to the
few windows that contain its k-gram, and the window hash is added to the join key. This keeps a phrase shared by many
items from fanning out to every document that contains it. Comparing the words then removes hash collisions. Everything
runs as DataFrame operations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from reviewmill.llm.expressions import (
    count_words,
    let,
    elements_at_offsets,
    extract_words,
)
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.session import checkpoint

# Matches a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

_LOW_HALF, _LARGEST_RANK = 2**32 - 1, 2**63 - 1
# Maximum number of 64-bit rows in the broadcast Bloom filter of benchmark fingerprints.
_BLOOM_FILTER_CELLS = 2**20


def _kgram_size(span: int) -> int:
    return (span + 1) // 2


def _winnow(texts: DataFrame, span: int) -> DataFrame:
    """Explode `texts`, which must have a `words` column, into one row per `fingerprint` and its `position`.

    Two texts that share `span` consecutive words share a fingerprint in them: the leftmost smallest k-gram hash.
    """
    kgram_size = _kgram_size(span)
    start = col("start")
    last_offset = span - kgram_size

    def hash_kgrams(words: Column) -> Column:
        return transform(
            words,
            lambda word, index: xxhash64(
                lit(span),
                word,
                *elements_at_offsets(words, index, range(1, kgram_size)),
            ),
        )

    def min_rank(*offsets: int) -> Column:
        """Return the minimum rank. A rank packs hash (high bits) and offset (low bits) to compare both at once."""
        ranks = (
            get("hashes", start + offset).bitwiseAND(~_LOW_HALF).bitwiseOR(offset + 1)
            for offset in offsets
        )
        return least(*ranks, *[lit(_LARGEST_RANK)] * max(2 - len(offsets), 0))

    # Explode to one row per span so the sliding minimum uses codegen; an array function would be interpreted. A
    # non-outer explode would make Spark compute every hash twice, just to filter out texts with no words.
    hashed_df = texts.withColumn("hashes", let(col("words"), hash_kgrams))
    spans_df = hashed_df.select("*", posexplode_outer("hashes").alias("start", "hash"))
    # The minimum changes when the k-gram leaving or entering the span ranks below all the remaining ones.
    has_new_minimum = (start == 0) | (
        min_rank(-1, last_offset) < min_rank(*range(last_offset))
    )
    position = (
        start - 1 + min_rank(*range(last_offset + 1)).bitwiseAND(_LOW_HALF).cast("int")
    )
    selected_df = spans_df.filter(
        (start + span <= F.size("words")) & has_new_minimum
    ).withColumn("position", position)
    return selected_df.select(
        *texts.columns,
        "position",
        zeroifnull(get("hashes", "position")).alias("fingerprint"),
    )


def _expand_hits_to_windows(
    hits_df: DataFrame, owner: str, span: int, sizes: Column, window: int
) -> DataFrame:
    """Return (owner, fingerprint, start, end, passage, passage_hash) per window of `sizes` around a hit's k-gram."""
    position = col("position")
    size = col("size")
    offset = col("offset")
    context_df = hits_df.withColumn("offset", greatest(position - window, lit(0)))
    context_df = context_df.withColumn(
        "words", F.slice("words", offset + 1, 2 * window)
    ).withColumn("size", explode(sizes))

    start = position - col("back")
    in_bounds = (start >= 0) & (start + size).between(
        position + _kgram_size(span), offset + F.size("words")
    )
    windows_df = (
        context_df.withColumn("back", explode(lit(list(range(window)))))
        .filter(in_bounds)
        .withColumn("start", start)
    )
    passage = concat_ws(" ", F.slice("words", col("start") - offset + 1, size)).alias(
        "passage"
    )
    passages_df = windows_df.select(
        owner, "fingerprint", "start", (col("start") + size).alias("end"), passage
    )
    return passages_df.withColumn("passage_hash", xxhash64("passage"))


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Filter `probe_df` with a Bloom filter of the fingerprints in `build_df`. Rejected rows are never shuffled."""
    cell = col("fingerprint").bitwiseAND(_BLOOM_FILTER_CELLS - 1).alias("cell")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in (20, 26, 32)
        )
    )
    bloom_filter_df = build_df.groupBy(cell).agg(bit_or(bitmask).alias("bits_set"))
    joined_df = probe_df.withColumn("cell", cell).join(
        broadcast(bloom_filter_df), "cell"
    )
    return joined_df.filter(bitwise_not("bits_set").bitwiseAND(bitmask) == 0).select(
        *probe_df.columns
    )


def _document_key(id: str, text: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return struct(col(id).alias("id"), xxhash64(text).alias("text_hash")).alias(
        "document"
    )


def _find_matching_passages(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, id: str, text: str
) -> DataFrame:
    """Return (document, start, end, item_ids) for every occurrence of a benchmark window, possibly with duplicates."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    # Items shorter than a window need denser fingerprints. Each span in use costs a pass, so keep the number small.
    spans = [window >> shift for shift in range(window.bit_length())]
    match_length = col("needed")
    items_df = checkpoint(
        benchmark_df.select(
            col("item_id").cast("string"),
            extract_words("text", WORD_PATTERN).alias("words"),
        )
        .withColumn("needed", least(F.size("words"), lit(window)))
        .withColumn(
            "span", array_max(F.filter(lit(spans), lambda span: span <= match_length))
        )
    )
    span_sizes_df = (
        items_df.filter("span IS NOT NULL")
        .groupBy("span")
        .agg(collect_set(match_length))
    )
    sizes_by_span = dict(span_sizes_df.collect()) or {window: [window]}

    def build_item_windows(span: int) -> DataFrame:
        return _expand_hits_to_windows(
            _winnow(items_df.filter(col("span") == span), span),
            "item_id",
            span,
            array(match_length),
            window,
        )

    join_keys = ["fingerprint", "passage_hash"]
    grouped_passages = reduce(
        DataFrame.union, map(build_item_windows, sizes_by_span)
    ).groupBy(*join_keys, col("passage").alias("wanted"))
    benchmark_lookup = Lookup.saved(
        grouped_passages.agg(collect_set("item_id").alias("item_ids"))
    )
    tokenized_df = docs_df.select(
        _document_key(id, text), extract_words(text, WORD_PATTERN).alias("words")
    )

    def build_document_windows(span: int) -> DataFrame:
        return _expand_hits_to_windows(
            _apply_bloom_filter(_winnow(tokenized_df, span), benchmark_lookup.table),
            "document",
            span,
            lit(sizes_by_span[span]),
            window,
        )

    hits_df = join_lookup(
        reduce(DataFrame.union, map(build_document_windows, sizes_by_span)),
        benchmark_lookup,
        join_keys,
    )
    return hits_df.filter("passage = wanted").select(
        "document", "start", "end", "item_ids"
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the benchmark overlap of each row of `docs_df` as (doc_id, n_words, hit_words, item_ids).

    Words are the matches of `WORD_PATTERN`, with A to Z lower-cased. A window is any `window` consecutive words of an
    item in `benchmark_df` (item_id, text), or all words of a shorter item. `hit_words` holds the 0-based positions of
    the words covered by a matching window, and `item_ids` the items those windows come from, sorted as strings.

    Null texts have no words, and an item without words matches nothing. Texts are never truncated. Items with the same
    id count as one; an item with a null id contributes to `hit_words` but not to `item_ids`. Duplicate documents each
    get a row. Other columns are ignored, empty input returns no rows, and an empty benchmark matches nothing.
    """
    hit_ranges = collect_set(struct("start", "end"))
    hit_positions = flatten(
        transform(
            hit_ranges,
            lambda hit_range: sequence(hit_range["start"], hit_range["end"] - 1),
        )
    )
    hits_df = (
        _find_matching_passages(docs_df, benchmark_df, window, id, text)
        .groupBy("document")
        .agg(
            hit_positions.alias("hit_words"),
            flatten(collect_set("item_ids")).alias("item_ids"),
        )
    )
    word_counts_df = docs_df.select(
        _document_key(id, text), count_words(text, WORD_PATTERN).alias("n_words")
    )
    array_cols = (
        sort_array(array_distinct(coalesce(name, array()))).alias(name)
        for name in hits_df.columns[1:]
    )
    return word_counts_df.join(hits_df, "document", "left").select(
        col("document.id").alias("doc_id"), "n_words", *array_cols
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    contaminated_keys = Lookup.saved(
        _find_matching_passages(docs_df, benchmark_df, window, id, text)
        .select("document")
        .distinct()
    )
    keyed_df = docs_df.select(_document_key(id, text), struct("*").alias("row"))
    return join_lookup(
        keyed_df, contaminated_keys, "document", "left_anti", stored=True
    ).select("row.*")
