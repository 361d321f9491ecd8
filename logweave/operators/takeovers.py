"""Sign-ins that succeed right after many failed password checks from the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.auth import auth_events

LOOK_BACK_SECONDS = 600
MIN_FAILURES = 5


def account_takeovers(
    records: DataFrame, year: int, look_back: int = LOOK_BACK_SECONDS, min_failures: int = MIN_FAILURES
) -> DataFrame:
    """Sign-ins after at least ``min_failures`` failed checks from their address within ``look_back`` seconds.

    One row per user, address and time: ``failures``, the distinct users they
    tried (``users_tried``) and those for the user who signed in
    (``own_failures``). A message delivered again counts once.

    Each failure counts for the sign-ins of a span of time after it. Adding one
    where the span opens and taking one away where it ends makes every count a
    running sum, however many events share an address. For distinct users the
    span ends early where the same user fails again. Time is cut into chunks of
    the look-back's length, so a busy address is spread and a span touches two
    chunks at most.
    """
    reach = look_back * 1_000_000
    events = (
        auth_events(records.dropDuplicates(["value"]), year)
        .where("event_time IS NOT NULL")
        .select("kind", "user", "address", F.unix_micros("event_time").alias("at"))
        .withColumn("chunk", F.expr(f"at div {reach}"))
    )
    # A failure also shows in the chunk before its own, whose last failures look for the user's next one.
    by_user = Window.partitionBy("address", "user", "seen_in").orderBy("at")
    followed = (
        events.where("kind = 'failure'")
        .select("*", F.explode(F.array("chunk", F.col("chunk") - 1)).alias("seen_in"))
        .withColumn("again", F.lead("at").over(by_user))
        .where("chunk = seen_in")
        .withColumn("ends", F.col("at") + reach)
        .withColumn("tried_until", F.least("ends", "again"))
    )

    def change(chunk, at, turn: int, failed, tried):
        """``turn`` orders equal times: spans from the chunk before, then sign-ins, then new spans and ends."""
        values = {"chunk": chunk, "at": at, "turn": F.lit(turn), "failed": failed, "tried": tried}
        return F.struct(*[value.cast("bigint").alias(name) for name, value in values.items()])

    one, none, following = F.lit(1), F.lit(0), F.col("chunk") + 1
    until = F.expr(f"tried_until div {reach}")
    changes = followed.select(
        "address",
        "user",
        F.inline(
            F.array(
                change(F.col("chunk"), F.col("at"), 2, one, one),
                change(following, following * reach, 0, one, (until == following).cast("int")),
                change(following, F.col("ends"), 2, -one, none),
                change(until, F.col("tried_until"), 2, none, -one),
            )
        ),
    )
    sign_ins = (
        events.where("kind = 'sign_in'")
        .select("address", "user", F.inline(F.array(change(F.col("chunk"), F.col("at"), 1, none, none))))
        .distinct()
    )
    so_far = Window.orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.union(sign_ins)
        .select(
            "user",
            "address",
            "turn",
            F.timestamp_micros("at").alias("signed_in_at"),
            F.sum("failed").over(so_far.partitionBy("address", "chunk")).alias("failures"),
            F.sum("tried").over(so_far.partitionBy("address", "chunk")).alias("users_tried"),
            F.sum("failed").over(so_far.partitionBy("address", "chunk", "user")).alias("own_failures"),
        )
        .where(f"turn = 1 AND failures >= {min_failures}")
        .drop("turn")
    )
