"""Column expressions for raw log lines.

Every function here takes and returns ``Column`` objects, so the work stays
inside Spark's generated code and runs the same in batch and streaming plans.
No function raises on dirty input: anything that cannot be read becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten tab-separated fields of the standard log layout, in line order.
LOG_FIELDS = (
    "line_id",
    "month",
    "date",
    "time",
    "level",
    "component",
    "pid",
    "content",
    "event_id",
    "template",
)

# English three-letter month abbreviations, January first (matched case-insensitively).
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Severity bands of numeric status codes: (label, lowest code, highest code), bounds inclusive.
SEVERITY_BANDS = (
    ("INFO", 200, 299),
    ("WARN", 300, 399),
    ("ERROR", 400, 499),
    ("CRITICAL", 500, 599),
)
UNKNOWN_SEVERITY = "UNKNOWN"

# Syslog-style line: id, month, day, time, level, service, pid, rest.
# (?U) makes \d and \s Unicode-aware; (?d) makes only \n end a line for ".". Words
# are letters, digits and underscores, without the combining marks of Java's \w.
_WORD = r"\p{L}\p{Nd}_"
SYSLOG_PATTERN = (
    rf"(?dU)^([{_WORD}]+)\s+([{_WORD}]+)\s+(\d+)\s+(\d+:\d+:\d+)\s+([{_WORD}]+)\s+([{_WORD}()]+)\s+(\d+)\s+(.*)"
)

# Independent searches meant for the six-field layout (day, month, year, level, service).
# Java's \w and \d are ASCII-only by default, which is what these searches want.
EXTRACT_PATTERNS = {
    "day": (r"(\d{1,2})\t", 1),
    "month": (r"\t(\w+)\t", 1),
    "year": (r"\t(\d+)\t", 1),
    "level": (r"\t(INFO|DEBUG|WARN|ERROR|TRACE)\t", 1),
    "service": (r"(INFO|DEBUG|WARN|ERROR|TRACE)\t(\w+)", 2),
}

# Characters up to U+0020 at either end of a value.
_EDGE_CONTROL_OR_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def decode_utf8(value: Column) -> Column:
    """Binary payload as text; NULL stays NULL and nothing is trimmed."""
    return value.cast("string")


def split_tabs(line: Column) -> Column:
    """All tab-separated pieces of a line, empty pieces and trailing ones kept."""
    return F.split(line, "\t", -1)


def tab_fields(line: Column, names=LOG_FIELDS) -> list[Column]:
    """The first ``len(names)`` tab-separated pieces as named columns.

    A missing piece is NULL, an empty one stays "", extra pieces are ignored.
    ``get`` (not ``[]``) keeps out-of-range indexes NULL under ANSI mode.
    """
    parts = split_tabs(line)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]



def month_number(month: Column) -> Column:
    """1-12 for an English three-letter abbreviation in any case, else NULL."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(month))
    return F.when(pos > 0, pos.cast("int"))


def event_time(month: Column, day: Column, time: Column, year) -> Column:
    """UTC instant from yearless month / day / time text and a year.

    Strict: the day is one or two ASCII digits naming a day that exists in that
    month of that year; the time is H:M:S with one or two digits each, hour
    0-23 and minute/second 0-59. Anything else, surrounding white space
    included, gives NULL rather than an error.
    """
    year_col = year if isinstance(year, Column) else F.lit(int(year))
    day_ok = day.rlike(r"^[0-9]{1,2}\z")
    time_ok = time.rlike(r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z")
    hms = F.split(time, ":")
    hour = F.get(hms, 0).try_cast("int")
    minute = F.get(hms, 1).try_cast("int")
    second = F.get(hms, 2).try_cast("int")
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    month_no = month_number(month)
    built = F.try_make_timestamp(
        year_col, month_no, day.try_cast("int"), hour, minute, second, F.lit("UTC")
    )
    return F.when(day_ok & time_ok & month_no.isNotNull(), F.when(in_range, built))


def nearest_year_time(month: Column, day: Column, time: Column, anchor: Column) -> Column:
    """Struct (year, ts) for yearless month / day / time nearest to ``anchor``.

    Candidates are the anchor's UTC year and its neighbours; the valid one
    closest to the anchor wins, the earlier one on a tie. NULL when no
    candidate is a valid time.
    """
    year = F.year(anchor)
    candidates = F.array(
        *[
            F.struct(
                F.abs(F.unix_micros(event_time(month, day, time, year + d)) - F.unix_micros(anchor)).alias("gap"),
                event_time(month, day, time, year + d).alias("ts"),
                (year + d).alias("year"),
            )
            for d in (-1, 0, 1)
        ]
    )
    valid = F.filter(candidates, lambda c: c["ts"].isNotNull())
    return F.array_min(valid)  # smallest gap first; ties go to the earlier time


def strip_control_edges(text: Column) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(text, _EDGE_CONTROL_OR_SPACE, "")


def status_code(code_text: Column) -> Column:
    """Integer status code from text, or NULL.

    The text, stripped of surrounding white space, must be an optionally signed
    decimal integer that fits 32 bits.
    """
    stripped = strip_control_edges(code_text)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+\z"), stripped.try_cast("int"))


def severity(code_text: Column) -> Column:
    """Severity band of a status code held as text; UNKNOWN for anything else."""
    code = status_code(code_text)
    expr = None
    for label, low, high in SEVERITY_BANDS:
        cond = code.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_SEVERITY)


def digits_fit(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` when it is only ASCII digits and fits, else NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(type_name))


def syslog_group(line: Column, group: int) -> Column:
    """Group ``group`` of the syslog layout match, "" when the line does not match."""
    return F.regexp_extract(line, SYSLOG_PATTERN, group)


def strip_unicode_space(text: Column) -> Column:
    """Remove Unicode white space from both ends (inner tabs stay)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def syslog_matches(line: Column) -> Column:
    """True when the line fits the syslog layout from its first character; never NULL."""
    return F.coalesce(line.rlike(SYSLOG_PATTERN), F.lit(False))


def extract_search(line: Column, field: str) -> Column:
    """Leftmost match of the field's search, "" when absent, NULL for a NULL line."""
    pattern, group = EXTRACT_PATTERNS[field]
    return F.regexp_extract(line, pattern, group)


def six_field_pieces(parts: Column) -> Column:
    """True when a line's tab-separated pieces fit the six-field layout; never NULL."""
    return F.coalesce(
        (F.size(parts) == 6)
        & F.get(parts, 0).rlike(r"^[0-9]{1,2}\z")
        & F.get(parts, 2).rlike(r"^[0-9]{4}\z"),
        F.lit(False),
    )


# Request lines in log content: "request <METHOD> <path> took <digits> ms".
REQUEST_CONTENT_PATTERN = r"^request ([A-Z]+) ([^ ]+) took ([0-9]+) ms\z"

# Authentication lines and the event code that marks each kind.
SIGN_IN_CODE = "E301"
FAILED_PASSWORD_CODE = "E302"
# The user is the text between the fixed words; the address is after the last " from ".
SIGN_IN_PATTERN = r"(?s)^user (.*) signed in from ((?:(?! from ).)*)\z"
FAILED_PASSWORD_PATTERN = r"(?s)^password check failed for (.*) from ((?:(?! from ).)*)\z"
