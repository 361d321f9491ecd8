"""Personal values in raw log lines replaced by stable pseudonyms."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.logline import decode_utf8

# The placeholder that message templates hold in place of a value.
PLACEHOLDER = "<*>"
# Where users and addresses stand in a line, whatever its layout.
PERSONAL = re.compile(
    r"(?:(?P<before>user )(?P<user>[^\t\n\r]*?)(?P<between> signed in from )"
    r"|(?P<before2>password check failed for )(?P<user2>[^\t\n\r]*?)(?P<between2> from ))(?P<address>\S+)"
    r"|(?P<before3>peer )(?P<address3>\S+)(?= closed the connection)"
)


def pseudonymizer(key: bytes) -> Callable[[str], str]:
    """Replaces every personal value of a line by a keyed hash of its kind and text."""

    def name(kind: str, value: str | None) -> str:
        if not value or value == PLACEHOLDER:
            return value or ""
        digest = hmac.new(key, f"{kind}:{value}".encode("utf-8", "surrogatepass"), hashlib.sha256)
        return f"{kind}-{digest.hexdigest()[:32]}"

    def replaced(match: re.Match) -> str:
        if match["before3"]:
            return "peer " + name("address", match["address3"])
        before, user, between = (match[g] or match[g + "2"] or "" for g in ("before", "user", "between"))
        return before + name("user", user) + between + name("address", match["address"])

    return lambda line: PERSONAL.sub(replaced, line)


def pseudonymize_lines(records: DataFrame, key: bytes) -> DataFrame:
    """Every record as a line in which users and addresses have pseudonyms.

    Equal values of a kind get equal pseudonyms wherever ``key`` is the same.
    Nobody can compute them without the key, which travels to the tasks inside
    the serialised function and so shows in no plan, log or output. A record
    without a value has no line; bytes that are no UTF-8 become replacement characters.
    """

    @F.pandas_udf("string")
    def pseudonymized(lines: pd.Series) -> pd.Series:
        replace = pseudonymizer(key)
        return lines.map(replace, na_action="ignore")

    line = F.make_valid_utf8(decode_utf8(F.col("value")))
    return records.select(
        "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), pseudonymized(line).alias("line")
    )
