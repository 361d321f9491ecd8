"""Message kinds in log lines: code/template frequencies, level counts, learned
templates and anomalous template-count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import logline as L
from logweave.operators.logs import split_once


def typed_lines(records: DataFrame, year: int) -> DataFrame:
    """Ten-field lines with an event time; other lines are left out."""
    field = {name: F.get(F.col("pieces"), i) for i, name in enumerate(L.LOG_FIELDS)}
    ts = L.event_time(field["month"], field["date"], field["time"], year)
    return (
        split_once(records).select(
            F.size("pieces").alias("_pieces"),
            ts.alias("event_time"),
            *[field[n].alias(n) for n in ("level", "component", "content", "event_id", "template")],
        )
        .where((F.col("_pieces") >= 10) & F.col("event_time").isNotNull())
        .drop("_pieces")
    )


def template_frequency(lines: DataFrame) -> DataFrame:
    """Lines per day, component, event code and template, with first and last times."""
    return lines.groupBy(
        F.to_date("event_time").alias("event_date"), "component", "event_id", "template"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def level_counts(lines: DataFrame) -> DataFrame:
    """Lines per hour, component and level, the level upper-cased."""
    return lines.groupBy(
        F.date_trunc("hour", "event_time").alias("hour_start"),
        "component",
        F.upper("level").alias("level"),
    ).agg(F.count(F.lit(1)).alias("lines"))


# A token holding a digit is a value (number, id, address, path with an id).
VARIABLE = "<*>"
_HAS_DIGIT = r"[0-9]"


def message_text(pieces, line):
    """The free-text message of a line: the content field of ten-field lines,
    the message of six-field lines, the whole line otherwise."""
    n = F.size(pieces)
    return (
        F.when(n >= 10, F.get(pieces, 7))
        .when(L.six_field_pieces(pieces), F.get(pieces, 5))
        .otherwise(line)
    )


def masked_tokens(message):
    """Whitespace tokens with every token that holds a digit replaced by ``<*>``."""
    tokens = F.split(F.coalesce(message, F.lit("")), r"\s+", -1)
    return F.transform(tokens, lambda t: F.when(t.rlike(_HAS_DIGIT), F.lit(VARIABLE)).otherwise(t))


def _generalise_once(templates: DataFrame, min_distinct: int) -> DataFrame:
    """One merging round over distinct templates (not lines).

    For each position, templates equal everywhere else are grouped; when a
    group shows at least ``min_distinct`` different constants at that
    position, the position becomes a variable for the whole group.
    """
    positions = templates.select(
        "tokens",
        F.posexplode("tokens").alias("pos", "token"),
    ).where(F.col("token") != VARIABLE)
    keyed = positions.withColumn(
        "masked", F.transform("tokens", lambda t, i: F.when(i == F.col("pos"), F.lit(VARIABLE)).otherwise(t))
    )
    spread = keyed.groupBy("masked", "pos").agg(F.count_distinct("token").alias("variety"))
    merges = (
        keyed.join(spread.where(F.col("variety") >= min_distinct), ["masked", "pos"])
        .groupBy("tokens")
        .agg(F.collect_set("pos").alias("merge_at"))
    )
    return (
        templates.join(merges, "tokens", "left")
        .select(
            "source",
            F.when(
                F.col("merge_at").isNull(), F.col("tokens")
            ).otherwise(
                F.transform(
                    "tokens",
                    lambda t, i: F.when(F.array_contains("merge_at", i), F.lit(VARIABLE)).otherwise(t),
                )
            ).alias("tokens"),
        )
    )


def mine_templates(lines: DataFrame, min_distinct: int = 3) -> DataFrame:
    """Learns templates from ``masked`` token arrays: (source, template) pairs.

    ``source`` is a distinct masked token array seen in the lines and
    ``template`` the generalised form it belongs to. Rounds run on the distinct
    token arrays only, so their cost follows the number of message shapes, not
    the number of lines, and they end when no template changes: a round only adds
    variables. Each round's result is written once to the checkpoint folder.
    """
    from logweave.session import materialize

    shapes = lines.select(F.col("masked").alias("source")).distinct()
    current = materialize(shapes.select("source", F.col("source").alias("tokens")), "templates")
    while True:
        nxt = materialize(_generalise_once(current, min_distinct), "templates")
        changed = nxt.join(current, ["source", "tokens"], "left_anti").limit(1).count()
        current = nxt
        if changed == 0:
            break
    return current.select("source", F.array_join("tokens", " ").alias("template"))


def assign_templates(records: DataFrame, min_distinct: int = 3) -> DataFrame:
    """Every record with its message, the learned template and a stable template id."""
    lines = split_once(records, ("partition", "offset", "timestamp")).select(
        "partition",
        "offset",
        "timestamp",
        message_text(F.col("pieces"), F.col("line")).alias("message"),
    ).withColumn("masked", masked_tokens(F.col("message")))
    learned = mine_templates(lines, min_distinct).withColumn("_shape", F.xxhash64("source"))
    # Join on a 64-bit hash of the token array (cheap to shuffle and sort), with
    # the arrays themselves compared as well so a hash collision cannot mislabel.
    keyed = lines.withColumn("_shape", F.xxhash64("masked"))
    return (
        keyed.join(
            learned,
            (keyed["_shape"] == learned["_shape"]) & (keyed["masked"] == learned["source"]),
            "left",
        )
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("kafka_timestamp"),
            "message",
            F.xxhash64("template").alias("template_id"),
            "template",
        )
    )


def template_window_counts(lines: DataFrame, window: str = "1 hour") -> DataFrame:
    """Lines per fixed window and template (the template field of ten-field lines)."""
    return (
        lines.groupBy(F.window("event_time", window).alias("w"), "template")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "template", "lines")
    )


def count_vector_anomalies(
    counts: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Windows whose template count vector lies far from the usual one.

    Each template's counts are standardised over all windows (a window without
    the template counts as zero), and the spread is floored at one line so near-constant templates do
    not dominate. A window's score is the mean squared standardised count over
    the templates; absent templates contribute (mean/std)^2 each, added through
    one total instead of materialising the window x template grid. Windows
    scoring more than ``sigmas`` standard deviations above the mean score are
    flagged.
    """
    windows = counts.select("window_start").distinct().count()
    n = float(max(windows, 1))
    per_template = (
        counts.groupBy("template")
        .agg(
            F.sum("lines").alias("s"),
            F.sum(F.col("lines") * F.col("lines")).alias("s2"),
        )
        .select(
            "template",
            (F.col("s") / F.lit(n)).alias("mean"),
            F.greatest(
                F.sqrt(F.greatest(F.col("s2") / F.lit(n) - (F.col("s") / F.lit(n)) ** 2, F.lit(0.0))),
                F.lit(1.0),
            ).alias("std"),
        )
    )
    baseline = per_template.select(
        F.sum((F.col("mean") / F.col("std")) ** 2).alias("absent_total"), F.count(F.lit(1)).alias("templates")
    )
    totals = baseline.first()
    absent_total, templates = (totals["absent_total"] or 0.0), (totals["templates"] or 0)
    z = counts.join(per_template, "template").withColumn(
        "z2", ((F.col("lines") - F.col("mean")) / F.col("std")) ** 2
    ).withColumn("zero2", (F.col("mean") / F.col("std")) ** 2)
    scored = (
        z.groupBy("window_start", "window_end")
        .agg(
            F.sum("z2").alias("present"),
            F.sum("zero2").alias("present_zero"),
            F.max_by("template", "z2").alias("top_template"),
        )
        .withColumn(
            "score",
            (F.col("present") + F.lit(absent_total) - F.col("present_zero")) / F.lit(float(max(templates, 1))),
        )
    )
    lines = counts.groupBy("window_start").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("templates")
    )
    stats = scored.agg(F.avg("score").alias("m"), F.stddev_pop("score").alias("sd")).first()
    cut = (stats["m"] or 0.0) + sigmas * (stats["sd"] or 0.0)
    return scored.join(lines, "window_start").select(
        "window_start", "window_end", "lines", "templates", "score", "top_template",
        (F.col("score") > F.lit(cut)).alias("anomalous"),
    )
