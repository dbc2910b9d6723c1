"""Who is behind the plays: rights holders, accounts in use at two booths, and the audience of advertisements.

Plays and other events meet by stretches of time as long as the limit between
them: two events in one stretch are near, and of the stretches beside it only the
nearest event counts.  So no two events are paired one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.logline import PLAY_TYPE, is_json_object, parse_payload
from playmart.operators.logs import classify_lines, plays
from playmart.operators.sessions import MINUTE, timed_records

AD_TYPE = "KTV_AD_SHOW_REQ"


def royalty_statement(lines: DataFrame, songs_raw: DataFrame) -> DataFrame:
    """Plays, songs and share of all plays per month and rights holder.

    A line sent again counts once, on its first day.  Unknown songs and those without a holder
    count under null.  Plays are counted per song before they meet the catalog.
    """
    once = lines.where(F.col("value").contains(PLAY_TYPE)).groupBy("value").agg(F.min("data_dt").alias("data_dt"))
    sung = plays(classify_lines(once)).groupBy(F.substring("data_dt", 1, 6).alias("month"), "songid").agg(F.count("*").alias("n"))
    holders = songs_raw.groupBy(F.col("nbr").alias("songid")).agg(F.min("auth_co").alias("auth_co"))
    per_holder = sung.join(holders, "songid", "left").groupBy("month", "auth_co").agg(
        F.sum("n").alias("n_plays"), F.count_distinct("songid").alias("n_songs")
    )
    months = sung.groupBy("month").agg(F.sum("n").alias("all_plays"))
    return per_holder.join(months, "month").select("month", "auth_co", "n_plays", "n_songs", (F.col("n_plays") / F.col("all_plays")).alias("share"))


def shared_accounts(timed_plays: DataFrame, minutes: int = 5) -> DataFrame:
    """Users with plays at two booths within ``minutes``: their plays, those that clash, booths, and the first clash.

    ``timed_plays`` has ``ms, mid, uid``.
    """
    width = minutes * MINUTE
    placed = timed_plays.where("mid is not null and uid is not null").select("uid", "mid", "ms", F.floor(F.col("ms") / width).alias("stretch"))
    held = placed.groupBy("uid", "stretch", "mid").agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    # the latest and the earliest play of a stretch, and those of any other booth
    keys = ["uid", "stretch"]
    ends = held.groupBy(*keys).agg(
        F.count("*").alias("booths"), F.max(F.struct("last", "mid")).alias("late"), F.min(F.struct("first", "mid")).alias("early")
    )
    others = held.join(ends, keys).groupBy(*keys).agg(
        F.any_value("booths").alias("booths"), F.any_value("late").alias("late"), F.any_value("early").alias("early"),
        F.max(F.when(F.col("mid") != F.col("late.mid"), F.col("last"))).alias("late_other"),
        F.min(F.when(F.col("mid") != F.col("early.mid"), F.col("first"))).alias("early_other"),
    )
    # each stretch as its own plays, those after it and those before it see it
    seen = lambda shift, here, before, after: F.struct(
        (F.col("stretch") + shift).alias("stretch"), (F.col("booths") if here else F.lit(None).cast("long")).alias("booths"),
        *(F.when(F.lit(before), F.col(c)).alias(f"before_{c}") for c in ("late", "late_other")),
        *(F.when(F.lit(after), F.col(c)).alias(f"after_{c}") for c in ("early", "early_other")),
    )
    around = others.select("uid", F.inline(F.array(seen(0, True, False, False), seen(1, False, True, False), seen(-1, False, False, True))))
    around = around.groupBy(*keys).agg(*(F.max(c).alias(c) for c in around.columns if c not in keys))
    before = F.when(F.col("before_late.mid") != F.col("mid"), F.col("before_late.last")).otherwise(F.col("before_late_other"))
    after = F.when(F.col("after_early.mid") != F.col("mid"), F.col("after_early.first")).otherwise(F.col("after_early_other"))
    clashes = (F.col("booths") > 1) | (F.col("ms") - before <= width) | (after - F.col("ms") <= width)
    judged = placed.join(around, keys).withColumn("clashes", F.coalesce(clashes, F.lit(False)))
    return judged.groupBy("uid").agg(
        F.count("*").alias("n_plays"), F.count_if("clashes").alias("n_clashing"), F.count_distinct("mid").alias("n_booths"),
        F.min(F.when(F.col("clashes"), F.col("ms"))).alias("first_ms"),
    ).where("n_clashing > 0")


def ad_shows(lines: DataFrame) -> DataFrame:
    """``ad_id, mid, ms`` of every advertisement shown at a booth."""
    shown = timed_records(lines, AD_TYPE).withColumn("ad", parse_payload(F.col("payload"), ("ad_id", "mid")))
    return shown.where(is_json_object(F.col("ad"))).select("ad.ad_id", "ad.mid", "ms").where("ad_id is not null and mid is not null")


def ad_audience(shows: DataFrame, timed_plays: DataFrame, minutes: int = 30) -> DataFrame:
    """Per advertisement its shows, booths, the shows with a play within ``minutes`` at the booth, and the users of those plays."""
    width = minutes * MINUTE
    stretch = F.floor(F.col("ms") / width).alias("stretch")
    span = [F.min("ms").alias("first"), F.max("ms").alias("last")]
    sung = timed_plays.where("mid is not null").groupBy("mid", "uid", stretch).agg(*span)
    shown = shows.groupBy("ad_id", "mid", stretch, "ms").agg(F.count("*").alias("n"))

    def beside(spans: DataFrame) -> DataFrame:
        """Each span under its own stretch and both beside it, with ``step`` from there to the span."""
        steps = F.array(*(F.struct((F.col("stretch") - s).alias("stretch"), F.lit(s).alias("step")) for s in (-1, 0, 1)))
        return spans.select(*(c for c in spans.columns if c != "stretch"), F.inline(steps))

    def near(first: Column, last: Column) -> Column:
        """Whether a span of plays reaches within the limit of a span of shows, given the step between them."""
        return (F.col("step") == 0) | ((F.col("step") < 0) & (first - F.col("last") <= width)) | ((F.col("step") > 0) & (F.col("first") - last <= width))

    booths = beside(sung.groupBy("mid", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    seen = shown.join(booths, ["mid", "stretch"]).where(near(F.col("ms"), F.col("ms"))).select("ad_id", "mid", "ms", "n").distinct()
    spans = shown.groupBy("ad_id", "mid", "stretch").agg(F.min("ms").alias("from_ms"), F.max("ms").alias("to_ms"))
    users = spans.join(beside(sung.where("uid is not null")), ["mid", "stretch"]).where(near(F.col("from_ms"), F.col("to_ms"))).select("ad_id", "uid").distinct()
    totals = shown.groupBy("ad_id").agg(F.sum("n").alias("n_shows"), F.count_distinct("mid").alias("n_booths"))
    return (
        totals.join(seen.groupBy("ad_id").agg(F.sum("n").alias("n_seen")), "ad_id", "left")
        .join(users.groupBy("ad_id").agg(F.count("*").alias("n_users")), "ad_id", "left")
        .fillna(0, ["n_seen", "n_users"])
    )
