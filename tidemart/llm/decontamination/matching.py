"""Matching documents against benchmark items by their templates, with built-in functions only.

Windows of the templates are hashed and joined. The matches of a document and an item that lie at
the same distance from each other form an alignment, which pairs the item's tokens with the
document's. An alignment is consistent if it fills the item's slots the way a rewrite of the
question would: equal values stay equal, and different names stay different.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    least,
    lit,
    min_by,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tidemart.llm.common.ids import exclude_ids
from tidemart.llm.decontamination.templates import (
    NAME,
    PLACEHOLDERS,
    Lexicon,
    lowercase_tokens,
    tokenize,
)
from tidemart.operators.joins import join_lookup, union_all
from tidemart.sources.scratch import materialize

# The sieve of item windows has at most 2 ** SIEVE_BITS rows of two longs, for any benchmark.
BLOOM_FILTER_BITS = 20


@dataclass(frozen=True)
class MatchRules:
    lexicon: Lexicon = Lexicon()
    # A shorter item is one window. A window that is mostly slots matches only with its own values.
    window: int = 8
    min_item_tokens: int = 5
    min_literal_tokens: int = 4
    # A document leaks an item if it repeats this many tokens of it in whole windows, or if its
    # consistent alignments cover this share of it.
    min_verbatim_tokens: int = 13
    min_coverage: float = 0.6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The pairs of `doc_id` and `item_id` in which the document leaks the item.

    `coverage` is the share of the item's tokens that was found, and `changed_slots` says how many
    of them had other values. Punctuation and spacing don't matter, nor does it if a copy is all in
    lower or upper case.

    Rows with a null key or text match nothing, and neither do items under `min_item_tokens`, which
    can't be told from common phrases. Repeated rows count once, and other columns are ignored.
    Texts of any length are searched whole, and if either table is empty there are no pairs.
    """
    items = _with_tokens(benchmark, item_key, item_text).withColumnRenamed(
        "id", "item_id"
    )
    index = materialize(_build_item_windows(items, rules))
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        rules.window
    ]
    texts = _with_template(_with_tokens(docs, key, text), rules.lexicon)
    windows = _apply_bloom_filter(_explode_windows(texts, lit(widths)), index)

    matches = windows.selectExpr("id AS doc_id", "at", "hash", "found").join(
        index, "hash"
    )
    alignments = _aggregate_alignments(
        matches.filter("NOT needs_own_values OR found = expected")
    )
    pairs = alignments.groupBy("doc_id", "item_id", "item_tokens").agg(
        _count_distinct_positions("if(consistent, places, verbatim_places)").alias(
            "covered"
        ),
        _count_distinct_positions("verbatim_places").alias("verbatim"),
        _count_distinct_positions("if(consistent, changed_places, array())").alias(
            "changed_slots"
        ),
    )
    coverage = col("covered") / col("item_tokens")
    leaks = (col("verbatim") >= rules.min_verbatim_tokens) | (
        coverage >= rules.min_coverage
    )
    return pairs.filter(leaks).select(
        "doc_id", "item_id", coverage.alias("coverage"), "changed_slots"
    )


def contamination_report(
    docs: DataFrame, leaks: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Per row of `docs`, whether `find_leaks` found it `contaminated`, and by how many items.

    `item_id`, `coverage` and `changed_slots` describe the best covered item, the first of any tied.
    """
    best = min_by(
        struct("item_id", "coverage", "changed_slots"),
        struct(-col("coverage"), "item_id"),
    )
    found = leaks.groupBy("doc_id").agg(count("*").alias("n_items"), best.alias("best"))
    ids = docs.select(col(key).alias("doc_id"))
    return join_lookup(ids, materialize(found), "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """The rows, unchanged, whose integer `key` is in none of the pairs from `find_leaks`."""
    return exclude_ids(docs, materialize(leaks.select(col("doc_id").alias(key))), key)


def _with_tokens(rows: DataFrame, key: str, text: str) -> DataFrame:
    named = rows.select(
        col(key).alias("id"), col(text).cast("string").alias("text")
    ).dropna()
    tokens = named.select("id", tokenize(col("text")).alias("tokens"))
    return tokens.withColumn("words", lowercase_tokens(col("tokens")))


def _with_template(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    return rows.withColumn("template", lexicon.template(col("tokens"), col("words")))


def _explode_windows(rows: DataFrame, widths: Column) -> DataFrame:
    """A row per window of each of the `widths`: where it is `at`, and the words `found` there.

    Generated code slices the words only for windows that pass a later broadcast join.
    """
    starts = expr(
        "if(size(words) >= width, sequence(1, size(words) - width + 1), NULL)"
    )
    # The outer form keeps the optimizer from tokenizing once more to filter out short texts.
    placed = rows.withColumn("width", explode_outer(widths)).withColumn(
        "at", explode_outer(starts)
    )
    slots, found = (
        F.slice(name, col("at"), col("width")) for name in ("template", "words")
    )
    windows = {"hash": xxhash64(slots), "slots": slots, "found": found}
    return placed.filter("at IS NOT NULL").withColumns(windows)


def _build_item_windows(items: DataFrame, rules: MatchRules) -> DataFrame:
    """The items' windows, both as written and as in a copy that has lost its mixed case."""
    spellings = union_all([items, items.withColumn("tokens", col("words"))])
    long_enough = spellings.filter(size("words") >= rules.min_item_tokens)
    width = array(least(size("words"), lit(rules.window)))
    literals = size(F.filter("slots", lambda token: ~token.isin(*PLACEHOLDERS)))
    windows = _explode_windows(
        _with_template(long_enough, rules.lexicon), width
    ).select(
        "hash",
        "width",
        "item_id",
        size("words").alias("item_tokens"),
        col("at").alias("item_at"),
        "slots",
        col("found").alias("expected"),
        (literals < rules.min_literal_tokens).alias("needs_own_values"),
    )
    return windows.distinct()


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Drop nearly all windows that no item has, before any shuffle, through a Bloom filter."""
    cell = shiftrightunsigned("hash", 64 - BLOOM_FILTER_BITS).alias("cell")
    bits = (
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    sieve = index.groupBy(cell).agg(expr(f"bit_or({bits}) AS known"))
    in_known_cells = windows.select("*", cell).join(broadcast(sieve), "cell")
    return in_known_cells.filter(f"({bits}) & ~known = 0")


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Per alignment, the `places` of the item that it covers and whether it is `consistent`.

    An alignment has no more tokens than its item, so the collected sets are small.
    """
    paired = matches.select(
        "doc_id",
        "item_id",
        "item_tokens",
        "item_at",
        expr("at - item_at AS distance"),
        expr("found = expected AS verbatim"),
        posexplode(arrays_zip("slots", "expected", "found")).alias("step", "token"),
    ).selectExpr("*", "item_at + step AS place", "token.*")
    grouped = paired.groupBy("doc_id", "item_id", "item_tokens", "distance").agg(
        expr("collect_set(place) AS places"),
        expr("collect_set(if(verbatim, place, NULL)) AS verbatim_places"),
        expr("collect_set(if(found != expected, place, NULL)) AS changed_places"),
        collect_set(when(col("slots").isin(*PLACEHOLDERS), col("token"))).alias(
            "fillings"
        ),
    )
    fillings = col("fillings")
    names = F.filter(fillings, lambda filling: filling.slots == NAME)
    return grouped.withColumn(
        "consistent", _all_distinct(fillings.expected) & _all_distinct(names.found)
    )


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)


def _count_distinct_positions(arrays: str) -> Column:
    """How many distinct places a group's arrays hold."""
    return expr(f"size(array_distinct(flatten(collect_set({arrays}))))")
