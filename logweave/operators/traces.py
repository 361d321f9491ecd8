"""Log events rebuilt from file lines, and the stack traces in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

# A stack frame continues the event of the line before it.
FRAME_START = "\tat "
# Lines of one file that a task looks at together; a longer file is spread over several.
SLICE_LINES = 100_000

FILE = ["host", "path"]


def newest_lines(lines: DataFrame, slice_lines: int) -> DataFrame:
    """Non-empty lines of the newest version of each file, once each, without trailing carriage returns."""
    newest = lines.groupBy(*FILE).agg(F.max("mtime").alias("mtime"))
    text = F.regexp_replace("line", r"\r+\z", "")
    return (
        lines.join(newest, [*FILE, "mtime"], "left_semi")
        .select(*FILE, "line_no", text.alias("line"), F.expr(f"line_no div {slice_lines}").alias("slice"))
        .where("line != ''")
        # All that follows within a slice keeps this distribution.
        .repartition(*FILE, "slice")
        .dropDuplicates([*FILE, "slice", "line_no"])
    )


def assemble_events(lines: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Whole log events of the newest version of each host file, in one row each.

    A line that starts with a tab, ``at`` and a space is a stack frame and
    belongs to the nearest earlier line; any other line starts an event. Frames
    at the top of a file form an event of their own. Empty lines, also those
    of carriage returns only, are passed over.

    Events are put together within slices of a file. Frames at the top of a
    slice continue the last event of an earlier slice and are joined to it
    afterwards; they are the only text that moves again.
    """
    frame = F.col("line").startswith(FRAME_START)
    order = Window.partitionBy(*FILE, "slice").orderBy("line_no")
    started = newest_lines(lines, slice_lines).select(
        "*", frame.alias("frame"), F.last(F.when(~frame, F.col("line_no")), ignorenulls=True).over(order).alias("start")
    )
    pieces = materialize(
        started.groupBy(*FILE, "slice", "start").agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count_if("frame").alias("frames"),
            F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n").alias("text"),
        ),
        "event-pieces",
    )
    # One row per slice: where its last event starts, carried on into the following slices.
    earlier = Window.partitionBy(*FILE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        pieces.groupBy(*FILE, "slice")
        .agg(F.max("start").alias("last_start"))
        .select(*FILE, "slice", F.last("last_start", ignorenulls=True).over(earlier).alias("continued"))
    )
    tails = (
        pieces.where("start IS NULL")
        .join(carried, [*FILE, "slice"])
        .groupBy(*FILE, F.col("continued").alias("start"))
        .agg(
            F.min("first_line").alias("tail_first"),
            F.max("last_line").alias("tail_last"),
            F.sum("frames").alias("tail_frames"),
            F.array_join(F.sort_array(F.collect_list(F.struct("first_line", "text")))["text"], "\n").alias("tail"),
        )
    )
    continued = (
        pieces.where("start IS NOT NULL")
        .join(tails.where("start IS NOT NULL"), [*FILE, "start"], "left")
        .select(
            *FILE,
            "first_line",
            F.coalesce("tail_last", "last_line").alias("last_line"),
            (F.col("frames") + F.coalesce("tail_frames", F.lit(0))).alias("frames"),
            F.concat_ws("\n", "text", "tail").alias("text"),
        )
    )
    headless = tails.where("start IS NULL").select(*FILE, "tail_first", "tail_last", "tail_frames", "tail")
    return continued.union(headless)


def trace_hotspots(events: DataFrame) -> DataFrame:
    """Per function: the traces it appears in, those it is the first frame of, and their hosts.

    The function of a frame is its text up to the first ``(``. One that repeats
    within a trace counts once.
    """
    frames = F.filter(F.split("text", "\n"), lambda line: line.startswith(FRAME_START))
    functions = F.transform(frames, lambda line: F.substring_index(F.substr(line, F.lit(len(FRAME_START) + 1)), "(", 1))
    traces = events.where("frames > 0").select("host", functions.alias("functions"))
    return (
        traces.select("host", F.posexplode(F.array_distinct("functions")).alias("at", "function"))
        # Counted per host first, so that hosts need not be gathered per function.
        .groupBy("function", "host")
        .agg(F.count("*").alias("traces"), F.count_if(F.col("at") == 0).alias("first_frames"))
        .groupBy("function")
        .agg(F.sum("traces").alias("traces"), F.sum("first_frames").alias("first_frames"), F.count("*").alias("hosts"))
    )
