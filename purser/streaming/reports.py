"""Streaming reports that correctly handle late, duplicate and out-of-order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser import manifest
from purser.functions.columns import all_present
from purser.functions.numeric import percentage
from purser.manifest import ANALYSIS_COLUMNS, KEY, LABEL, SHIP
from purser.operators.joins import normalise_join_key
from purser.operators.outliers import Fences, fit_fences
from purser.operators.relational import filter_equals
from purser.operators.spelling import correct_typos_stateless
from purser.operators.summaries import stat_aggregates, summarise
from purser.streaming.arrivals import deduplicate_stream
from purser.streaming.revisions import build_changelog
from purser.streaming.sinks import RunningJob, Sink


def survival_rates(
    feed: DataFrame, output_path: str, every: str | None = None
) -> RunningJob:
    """Maintain survival rates by class and sex in `survival/`, from each passenger's latest message.

    An update can move a passenger between groups, so it is retracted from the old group and added
    to the new one. A batch's cost thus scales with its size, not with the number of passengers.
    """

    def compute_deltas(changelog_df: DataFrame) -> DataFrame:
        sign, survived = F.col("sign"), F.col(LABEL)
        return changelog_df.select(
            "pclass",
            "sex",
            sign.alias("passengers"),
            F.when(survived.isNull(), 0).otherwise(sign).alias("total"),
            (sign * F.zeroifnull(survived)).alias("survivors"),
        )

    def build_report(counts_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("passengers", "total", "survivors")
        )
        totals_df = summarise(
            filter_equals(counts_df, "sex", *manifest.SEXES), ["pclass", "sex"], *sums
        )
        survival_pct = percentage(F.col("survivors"), F.col("total"))
        return totals_df.filter("passengers > 0").withColumn(
            "survival_pct", survival_pct
        )

    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', recorded_at)"
    )
    version = [F.coalesce(epoch_micros, F.lit(-(2**62))), F.col("msg_id")]
    changelog_df = build_changelog(feed, KEY, version, ["pclass", "sex", LABEL])
    changelog_df = correct_typos_stateless(
        changelog_df, {"sex": manifest.SEXES}, manifest.TYPO_SIMILARITY_CUTOFF
    )
    job = Sink(feed.sparkSession, output_path, "survival", every).keep_total(
        changelog_df, compute_deltas, build_report
    )
    return RunningJob(job.query, lambda: job.read().drop("passengers"))


def missing_by_day(
    feed: DataFrame, output_path: str, every: str | None = None
) -> RunningJob:
    """Maintain the missing-value percentage per analysis column and event day in `missing/`."""

    def build_report(daily_counts_df: DataFrame) -> DataFrame:
        unpivoted_df = daily_counts_df.unpivot(
            ["event_day", "n_messages"], None, "column_name", "n_missing"
        )
        missing_pct = percentage(F.col("n_missing"), F.col("n_messages")).alias(
            "missing_pct"
        )
        return unpivoted_df.select(
            "event_day", "column_name", "n_messages", "n_missing", missing_pct
        )

    event_day = F.coalesce("recorded_at", "received_at").cast("date").alias("event_day")
    missing_flags = [
        (~all_present(feed, [name])).alias(name) for name in ANALYSIS_COLUMNS
    ]
    deduplicated_df = deduplicate_stream(
        feed.select("msg_id", event_day, *missing_flags), ["msg_id"]
    )
    missing_counts = (F.count_if(name).alias(name) for name in ANALYSIS_COLUMNS)
    daily_counts_df = deduplicated_df.groupBy("event_day").agg(
        F.count("*").alias("n_messages"), *missing_counts
    )
    return Sink(feed.sparkSession, output_path, "missing", every).keep_current(
        daily_counts_df, build_report
    )


def fare_stats(
    feed: DataFrame, passengers: DataFrame, output_path: str, every: str | None = None
) -> RunningJob:
    """Maintain fare statistics and outlier counts per ship in `fares/`.

    Outlier fences are fitted on `passengers` on the first run and reused to keep counts consistent.
    """
    sink = Sink(feed.sparkSession, output_path, "fares", every)
    fence_params = sink.output.learn_once(
        "fare_fences", lambda: fit_fences(passengers, ["fare"])["fare"]._asdict()
    )
    fares_df = feed.filter(all_present(feed, [SHIP, "fare"]))
    fares_df = fares_df.select(
        "msg_id", normalise_join_key(SHIP).alias("ship_key"), "fare"
    )
    ship_stats_df = (
        deduplicate_stream(fares_df, ["msg_id"])
        .groupBy("ship_key")
        .agg(
            F.count("*").alias("n"),
            *stat_aggregates(fares_df, "fare", "mean", "std", "min", "max"),
            F.count_if(Fences(**fence_params).exceeded_by(F.col("fare"))).alias(
                "n_outliers"
            ),
        )
    )
    return sink.keep_current(ship_stats_df)
