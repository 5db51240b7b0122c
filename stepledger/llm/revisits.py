"""Resolve "not modified" revisit records in a web archive to their original responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unix_micros,
    when,
)

from stepledger.functions.columns import let
from stepledger.storage.scratch import materialize

# Headers that a 304 response must not update: those that describe the stored payload, and
# hop-by-hop headers (RFC 9111, sections 3.1 and 3.2).
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

_URL = r"^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"
_DAY_MICROSECONDS = 86_400_000_000


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Lowercases the scheme and host, removes the default port, fragment, dot segments and tracking
    parameters, and sorts the remaining parameters. Values that are not URLs are only trimmed.
    """

    def normalize(raw_url: Column) -> Column:
        scheme, user, host, path, query = (
            regexp_extract(raw_url, _URL, n) for n in range(1, 6)
        )
        origin = concat(lower(scheme), user, lower(host))
        origin = regexp_replace(
            origin, r"^(?:(http://.*):80|(https://.*):443)$", "$1$2"
        )
        params = F.filter(
            split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
        )
        sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
        normalized = concat_ws(
            "?", concat(origin, _remove_dot_segments(path)), sorted_query
        )
        return when(scheme != "", normalized).otherwise(raw_url)

    return let(trim(url), normalize)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Match each not-modified revisit in the output of ``read_warc`` to its original response.

    The original is the latest full response with the same canonical URL and a strictly earlier
    date, with ties broken by the greatest ``record_id``. A response with status 304 also counts as
    a revisit. Returns one row per revisit, including duplicates, with ``record_id``, ``url``,
    ``canonical_url``, ``date``, ``original_id``, ``original_date`` and an ``outcome``:

    - ``validated``: the ETags match or, if either is missing, the Last-Modified dates match;
    - ``unvalidated``: the two records have no validator in common;
    - ``mismatch``: the validators differ, so the revalidated version is not in the archive;
    - ``no_original``: there is no earlier full response, or the URL or date is null.

    The first two outcomes also include the original's ``status``, payload ``location`` and
    ``headers``, updated with the revisit's allowed headers. Records with a ``fault`` are ignored.
    """
    warc_type = col("warc_type")
    status = col("status")
    not_modified = col("profile").endswith("/server-not-modified") | (status == 304)
    is_revisit = coalesce(
        warc_type.isin("revisit", "response") & not_modified, lit(False)
    )
    is_full = (
        (warc_type == "response") & status.isin(200, 203) & col("truncated").isNull()
    )
    records = materialize(
        captures.where(col("fault").isNull() & (is_revisit | is_full)).select(
            canonicalize_url(col("url")).alias("resource"),
            unix_micros("date").alias("instant"),
            is_revisit.alias("revisit"),
            struct("record_id", "url", "date", "status", "headers", "location").alias(
                "capture"
            ),
        )
    )
    originals = (
        records.where("NOT revisit")
        .groupBy("resource", col("instant").alias("confirmed"))
        .agg(F.max("capture").alias("original"))
    )
    # Materialize the right side of both joins so Spark can split skewed keys across tasks.
    joined = (
        records.where("revisit")
        .join(materialize(_as_of_join(records)), ["resource", "instant"], "left")
        .join(materialize(originals), ["resource", "confirmed"], "left")
    )

    new = col("capture.headers")
    stored = col("original.headers")
    outcome = when(col("original").isNull(), "no_original").otherwise(
        _validate_etag(new, stored)
    )
    is_resolved = col("outcome").isin("validated", "unvalidated")
    return joined.withColumn("outcome", outcome).select(
        "capture.record_id",
        "capture.url",
        col("resource").alias("canonical_url"),
        "capture.date",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        "outcome",
        when(is_resolved, col("original.status")).alias("status"),
        when(is_resolved, _merge_headers(stored, new)).alias("headers"),
        when(is_resolved, col("original.location")).alias("location"),
    )


def _as_of_join(records: DataFrame) -> DataFrame:
    """Find the latest earlier full response for each revisited ``resource`` and ``instant``.

    Its timestamp is returned as ``confirmed``. To handle skew, the join runs on distinct timestamps
    partitioned by day and carries one value forward between days, so even a URL with a third of
    all captures is spread across many tasks.
    """
    timestamps = (
        records.dropna(subset=["resource", "instant"])
        .groupBy("resource", "instant")
        .agg(
            F.max(when(~col("revisit"), col("instant"))).alias("fetched"),
            bool_or("revisit").alias("revisited"),
        )
        .withColumn("day", floor(col("instant") / _DAY_MICROSECONDS))
    )

    def previous_fetch(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("fetched").over(window.rowsBetween(Window.unboundedPreceding, -1))

    daily = timestamps.groupBy("resource", "day").agg(F.max("fetched").alias("fetched"))
    carryover = daily.select(
        "resource", "day", previous_fetch("day", "resource").alias("carried")
    )
    original_ts = coalesce(previous_fetch("instant", "resource", "day"), col("carried"))
    return (
        timestamps.join(carryover, ["resource", "day"])
        .withColumn("confirmed", original_ts)
        .where("revisited")
        .select("resource", "instant", "confirmed")
    )


def _validate_etag(new: Column, stored: Column) -> Column:
    """Return the validation outcome by comparing ETags, falling back to Last-Modified.

    A strong ETag matches only itself; a weak one also matches its strong form (RFC 9111, 4.3.4).
    """
    new_etag = _get_header_value(new, "etag")
    stored_etag = _get_header_value(stored, "etag")
    etag_matches = (new_etag == stored_etag) | (
        new_etag == concat(lit("W/"), stored_etag)
    )
    matches = coalesce(
        etag_matches,
        _get_header_value(new, "last-modified")
        == _get_header_value(stored, "last-modified"),
    )
    return (
        when(matches.isNull(), "unvalidated")
        .when(matches, "validated")
        .otherwise("mismatch")
    )


def _merge_headers(stored: Column, new: Column) -> Column:
    def get_name(header: Column) -> Column:
        return lower(header["name"])

    def drop_headers(headers: Column, excluded: Column) -> Column:
        present = coalesce(headers, array())
        return let(
            excluded,
            lambda names: F.filter(
                present, lambda h: ~array_contains(names, get_name(h))
            ),
        )

    connection = array_join(_filter_headers(new, "connection")["value"], ",")
    hop_by_hop = regexp_extract_all(lower(connection), lit(r"[^\s,]+"), 0)
    allowed = drop_headers(new, concat(lit(list(PROTECTED_HEADERS)), hop_by_hop))
    return let(
        allowed,
        lambda updates: concat(
            drop_headers(stored, transform(updates, get_name)), updates
        ),
    )


def _filter_headers(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)


def _get_header_value(headers: Column, name: str) -> Column:
    return get(_filter_headers(headers, name), 0)["value"]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    padded = regexp_replace(path, r"^$|/\.\.?$", "$0/")
    return aggregate(
        regexp_extract_all(padded, lit("/[^/]*"), 0), lit(""), apply_segment
    )
