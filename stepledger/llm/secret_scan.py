"""Scan for secrets using a trigram inverted index. Runs entirely in Spark SQL.

Each rule's pattern is compiled to a Boolean trigram query. Postings are bitmaps over blocks of 64
``doc_id`` values, so queries evaluate with bitwise AND and OR, and frequent trigrams do not produce
long posting lists. Each pattern then runs only on its candidate documents. Patterns without
required trigrams fall back to a full scan.

Every input row produces a result, including duplicates. Null or empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from stepledger.functions.columns import evaluate_once, let
from stepledger.llm.placement import broadcast_if_small
from stepledger.llm.text import select_texts
from stepledger.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as the leftmost non-overlapping Java regex matches.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped. The pattern must
    not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Published formats of keys, tokens and credentials.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:@/]+:[^\s:@/]+@"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build a ``postings`` bitmap for each ``trigram`` of the case-folded text and id ``block``.

    Persist the index to rescan the same corpus as rules change. If it is not persisted, Spark
    pushes down the trigram filter and builds only the postings that the rules need.
    """
    folded = lower(regexp_replace("text", r"[^\x00-\x7F]", "?")).cast("binary")
    positions = sequence(lit(1), greatest(length("folded") - 2, lit(1)))
    return (
        select_texts(documents)
        .select(
            _doc_block_id().alias("block"),
            _doc_bitmask().alias("bit"),
            folded.alias("folded"),
        )
        .select("*", explode(positions).alias("place"))
        .groupBy(
            substring("folded", col("place"), 3).cast("string").alias("trigram"),
            "block",
        )
        .agg(bit_or("bit").alias("postings"))
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with one bitmap per query in ``matches``."""
    trigrams = sorted(set().union(*map(trigrams_in, queries)))
    postings = (
        index.where(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "postings"))).alias(
                "postings"
            )
        )
    )
    matches = postings.select(
        "block", array(*map(_query_bitmap, queries)).alias("matches")
    )
    return matches.where(exists("matches", lambda bitmap: bitmap != 0))


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with ``kind``, ``start`` and ``end``.

    Positions are zero-based code point offsets, with an exclusive end. Spans are sorted by start,
    then by rule order. ``index`` is a persisted result of ``build_trigram_index`` for the same
    documents.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    texts = select_texts(documents)
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        index = build_trigram_index(documents) if index is None else index
        candidates = find_candidates(index, list(queries.values()))
        texts = texts.withColumn("block", _doc_block_id())
        texts = texts.join(
            broadcast_if_small(candidates, F.size("matches")), "block", "left"
        )

    def apply_rule(rank: int, rule: Rule) -> Column:
        has_match = col("text").rlike(rule.pattern)
        if rule in queries:
            bitmap = col("matches")[list(queries).index(rule)]
            has_match = when(bitmap.bitwiseAND(_doc_bitmask()) != 0, has_match)
        return when(has_match, _find_match_spans(col("text"), rank, rule)).otherwise(
            array()
        )

    spans = sort_array(
        concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))
    )
    output_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc_id", evaluate_once(output_spans).alias("spans"))


def _doc_block_id() -> Column:
    return shiftright("doc_id", 6)


def _doc_bitmask() -> Column:
    return expr("shiftleft(1L, int(doc_id & 63))")


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(col("postings")[query], lit(0))
    op_name = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    return reduce(
        lambda left, right: getattr(left, op_name)(right),
        map(_query_bitmap, query.parts),
    )


def _find_match_spans(text: Column, rank: int, rule: Rule) -> Column:
    """Compute a rule's match spans from the cumulative lengths of matches and preceding gaps."""

    def lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string))

    def match_lengths(group: int) -> Column:
        return lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_span(size: Column, end: Column) -> Column:
        fields = {
            "start": end - size,
            "rank": lit(rank),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate(sizes: Column) -> Column:
        gaps = F.slice(lengths(split(text, rule.pattern)), 1, F.size(sizes))
        ends = _prefix_sums(zip_with(gaps, sizes, lambda gap, size: gap + size))
        return zip_with(sizes, ends, build_span)

    def null_if_too_short(span: Column, size: Column) -> Column:
        return when(size >= rule.min_length, span)

    spans = zip_with(
        let(match_lengths(0), locate), match_lengths(rule.group), null_if_too_short
    )
    return F.filter(spans, lambda span: span.isNotNull())


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, which scales to texts with many matches."""

    def add_shifted(acc: Column, power: Column) -> Column:
        offset = call_function("shiftleft", lit(1), power)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        powers = sequence(lit(0), log2(F.size(values) + 1).cast("int"))
        return aggregate(powers, values, add_shifted)

    return let(numbers, scan)
