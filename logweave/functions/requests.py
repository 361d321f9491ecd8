"""Column expressions for request messages (JSON request events)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The request-event payload: four text fields and a numeric response time.
REQUEST_FIELDS = ("timestamp", "service", "endpoint", "category", "response_time")

# Categories a request event may carry, exactly as written.
CATEGORIES = ("INFO", "WARN", "ERROR", "CRITICAL", "UNKNOWN")
CRITICAL = "CRITICAL"
ERROR = "ERROR"

# yyyy-MM-dd, T or space, HH:mm:ss, optional fraction, optional zone (Z or +HH:mm / -HH:mm).
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


# A payload is read as the first of two list elements. The parser stops at the
# end of the list, so text that goes on after the object keeps the second
# element, which marks the end, from being where it should. The response time
# stays a variant, so that a string or a boolean there is told from a number
# without spoiling the other fields.
_END = "end of payload"
_LISTED_DDL = (
    "ARRAY<STRUCT<timestamp: STRING, service: STRING, endpoint: STRING, category: STRING, response_time: VARIANT, "
    f"`{_END}`: BOOLEAN>>"
)
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_requests(text: Column) -> Column:
    """The payload as a list of request events, NULL when it is not JSON."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), _LISTED_DDL, _STRICT)


def request_parts(rows: Column) -> Column:
    """The decoded payload from ``parsed_requests``, to be finished by ``finish_request``.

    A struct of the text fields, the numeric response time and ``whole``: true
    when the text is one complete JSON object.
    """
    alone = (F.size(rows) == 2) & F.get(rows, F.lit(1))[_END]
    one = F.when(alone, F.get(rows, F.lit(0)))
    value = one["response_time"]
    number = F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double")
    )
    return F.struct(
        *[one[f].alias(f) for f in REQUEST_FIELDS[:4]],
        number.alias("response_time"),
        one.isNotNull().alias("whole"),
    )


def finish_request(parts: Column) -> list[Column]:
    """The five request fields from ``request_parts``; NULL unless the text was one object.

    Non-finite numbers (NaN, infinities) are not response times and give NULL.
    """
    whole = parts["whole"]
    rt = parts["response_time"]
    finite = ~F.isnan(rt) & (F.abs(rt) < F.lit(float("inf")))
    cols = [F.when(whole, parts[f]).alias(f) for f in REQUEST_FIELDS[:4]]
    cols.append(F.when(whole & finite, rt).alias("response_time"))
    return cols


def parse_event_time(ts: Column) -> Column:
    """UTC instant from ISO-like text; text without a zone is read as UTC.

    Text that does not fit the accepted shape, epoch numbers included, is NULL.
    """
    has_zone = ts.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
    zoned = F.when(has_zone, ts).otherwise(F.concat(ts, F.lit("Z")))
    return F.when(ts.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def normalize_route(endpoint: Column) -> Column:
    """Stable route name for an endpoint.

    Drops everything from the first ``?``, replaces each path segment made only
    of ASCII digits with ``{id}``, then removes one trailing ``/`` unless the
    route is just ``/``. NULL stays NULL.
    """
    no_query = F.regexp_replace(endpoint, r"\?[\s\S]*\z", "")
    ids = F.regexp_replace(no_query, r"(^|/)[0-9]+(?=/|\z)", "$1{id}")
    return F.regexp_replace(ids, r"(?<=[\s\S])/\z", "")


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact integer sum and a count; NULL when the count is zero."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def weighted_mean(values: Column, weights: Column) -> Column:
    """Aggregate: mean of the non-NULL values, each counted as often as its weight says."""
    used = F.when(values.isNotNull(), weights)
    return F.try_divide(F.sum(values * weights), F.sum(used).cast("double"))
