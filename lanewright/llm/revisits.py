"""Resolve "304 Not Modified" revisit records in a web archive to their original payloads.

A revisit is joined to the latest earlier full response for the same canonical URL. Their validators
must match, and the revisit's headers then update the stored ones as they would in an HTTP cache
(RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from lanewright.llm.steps import materialize_as_table
from lanewright.operators.running import max_before, with_running_aggregates
from lanewright.operators.skew import salted_join

# Headers that a 304 must not update: hop-by-hop headers and those describing the stored payload.
NON_UPDATABLE_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization"
    " proxy-connection te trailer transfer-encoding upgrade content-digest content-encoding"
    " content-length content-md5 content-range content-type"
).split()

# Query parameters used only for visitor tracking.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*).*"
)
_EMPTY_HEADERS_SQL = "CAST(array() AS array<struct<name: string, value: string>>)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it is not an absolute URL.

    Scheme and host are lowercased, dot segments resolved and query parameters sorted. User info,
    default port, tracking parameters and fragment are dropped. The path remains case-sensitive,
    and ``http`` and ``https`` remain distinct.
    """
    trimmed = btrim(url, lit(" <>"))
    origin = lower(regexp_replace(trimmed, _URL_PATTERN, "$1$2"))
    origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = regexp_extract(trimmed, _URL_PATTERN, 3)
    query = regexp_extract(trimmed, _URL_PATTERN, 4)
    resolved_path = aggregate(
        split(regexp_replace(substr(path, lit(2)), r"(^|/)\.\.?$", "$0/"), "/"),
        lit(""),
        lambda acc, segment: when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
        .when(segment == ".", acc)
        .otherwise(concat(acc, lit("/"), segment)),
    )
    path = when(path.contains("/.") | (path == ""), resolved_path).otherwise(path)
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return when(
        trimmed.rlike(_URL_PATTERN), concat(rtrim(origin, lit(".:")), path, query)
    )


def _get_header(headers_col: str, name: str) -> Column:
    """Return the first value of a header, matching its name case-insensitively."""
    return get(F.filter(headers_col, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Return the stored headers that are not replaced, followed by the updatable incoming ones."""

    def get_name(header: Column) -> Column:
        return lower(header["name"])

    stored, incoming = (
        coalesce(headers, expr(_EMPTY_HEADERS_SQL)) for headers in (stored, incoming)
    )
    connection_values = F.filter(
        incoming, lambda header: get_name(header) == "connection"
    )["value"]
    hop_by_hop_names = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    updates = F.filter(
        incoming,
        lambda header: ~get_name(header).isin(NON_UPDATABLE_HEADERS)
        & ~array_contains(hop_by_hop_names, get_name(header)),
    )

    def apply_updates(new_headers: Column) -> Column:
        retained = F.filter(
            stored,
            lambda old: ~exists(
                new_headers, lambda new: get_name(new) == get_name(old)
            ),
        )
        return concat(retained, new_headers)

    return transform(array(updates), apply_updates)[0]


def resolve_revisits(
    records_df: DataFrame, require_validator: bool = False
) -> DataFrame:
    """Resolve the not-modified revisits in ``records_df``, the output of ``parse_archives``.

    A full response has status 200 and an untruncated payload. It must be strictly earlier than the
    revisit; timestamp ties go to the greatest record id. The validator is the first of payload
    digest, ``ETag`` and ``Last-Modified`` that both records have. A strong ETag on the revisit
    matches only the same strong ETag; a weak one matches either form. A mismatch means that the
    response the revisit refers to is missing, and there is no fallback to an older one.

    Rows are deduplicated by id, URL and date. Empty and large payloads are passed through
    unchanged. Empty input gives an empty result, and other columns are ignored. The as-of join runs
    on equal-sized ranges and without payloads, so it tolerates any skew in the URLs.

    Args:
        require_validator: Leave a revisit unresolved if it has no validator in common with the
            response.

    Returns:
        One row per revisit with its ``outcome``: ``resolved``, ``validator_mismatch``,
        ``no_validator``, ``no_original``, or ``unusable`` if its URL or date is null or unparseable.
        Resolved rows have the ``status`` and ``payload`` of the response and the merged
        ``headers``.
    """
    record_type = col("record_type")
    status = col("status")
    has_full_payload = col("truncated").isNull() & col("payload").isNotNull()
    is_full_response = (record_type == "response") & (status == 200) & has_full_payload
    is_not_modified = col("profile").endswith("/server-not-modified") | (status == 304)
    is_revisit = (record_type == "revisit") & is_not_modified
    record_key = struct("date", "record_id", "target_uri").alias("record")
    validators = struct(
        lower("payload_digest").alias("digest"),
        _get_header("headers", "etag").alias("etag"),
        _get_header("headers", "last-modified").alias("modified"),
    )
    captures_df = materialize_as_table(
        records_df.filter(is_full_response | is_revisit).select(
            coalesce(canonical_url(col("target_uri")), lit("")).alias("url"),
            "date",
            (record_type == "response").alias("full"),
            record_key,
            validators.alias("validators"),
            when(record_type == "revisit", col("headers")).alias("headers"),
        )
    )
    is_usable = (col("url") != "") & col("date").isNotNull()
    candidate_original = when(col("full") & is_usable, struct("record", "validators"))
    revisits_df = (
        with_running_aggregates(
            captures_df,
            "url",
            ["date", "full", "record"],
            original=max_before(candidate_original),
        )
        .filter(~col("full"))
        .dropDuplicates(["record"])
    )
    validator, is_match = _compare_validators(
        col("original.validators"), col("validators")
    )
    outcome = (
        when(~is_usable, "unusable")
        .when(col("original").isNull(), "no_original")
        .when(~is_match, "validator_mismatch")
        .when(validator.isNull() & require_validator, "no_validator")
        .otherwise("resolved")
    )
    outcomes_df = materialize_as_table(
        revisits_df.select(
            "record.*",
            nullif("url", lit("")).alias("canonical_url"),
            outcome.alias("outcome"),
            validator.alias("validator"),
            col("original.record.record_id").alias("original_id"),
            col("original.record.date").alias("original_date"),
            when(outcome == "resolved", col("original.record")).alias("record"),
            col("headers").alias("fresh"),
        )
    )
    responses_df = records_df.filter(is_full_response).select(
        record_key, "status", "headers", "payload"
    )
    joined_df = salted_join(
        outcomes_df,
        responses_df,
        ["record"],
        ["record_id", "date"],
        "left",
        drop_copies=True,
    )
    merged_headers = merge_headers(col("headers"), col("fresh"))
    headers = when(col("outcome") == "resolved", merged_headers)
    return joined_df.withColumn("headers", headers).drop("record", "fresh")


def _compare_validators(stored: Column, incoming: Column) -> tuple[Column, Column]:
    """Return the first common validator's name and whether it matches, or nulls if there is none."""

    def get_digest_algorithm(validators: Column) -> Column:
        return substring_index(validators["digest"], ":", 1)

    is_same_algorithm = get_digest_algorithm(stored) == get_digest_algorithm(incoming)
    weak_etag = concat(lit("W/"), stored["etag"])
    checks = {
        "digest": when(is_same_algorithm, stored["digest"] == incoming["digest"]),
        "etag": (incoming["etag"] == stored["etag"]) | (incoming["etag"] == weak_etag),
        "last_modified": stored["modified"] == incoming["modified"],
    }
    names = (when(check.isNotNull(), name) for name, check in checks.items())
    return coalesce(*names), coalesce(*checks.values())
