"""Health reports and alerts for scoring runs, computed from per-batch metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_divide,
)

from moodtape.functions.json import parse_json_records
from moodtape.functions.numbers import round_for_comparison
from moodtape.functions.scores import reliability_tier
from moodtape.sources.tables import ERROR_LIST, SOURCE_LIST

REPORT_DATES = 30
TOTALS = ("total_articles", "successful_scrapes", "failed_scrapes")

# A date triggers an alert if a metric exceeds ALERT_FACTOR times its mean over the previous BASELINE_DATES dates.
BASELINE_DATES = 7
ALERT_FACTOR = 2


def filter_latest_dates(metrics: DataFrame, num_dates: int = REPORT_DATES) -> DataFrame:
    """Keep the batches from the latest run dates in the data. At most ``num_dates`` rows are broadcast."""
    latest_dates = (
        metrics.select("run_date").distinct().orderBy(desc("run_date")).limit(num_dates)
    )
    return metrics.join(broadcast(latest_dates), "run_date", "left_semi")


def _explode_entries(metrics: DataFrame, column: str) -> DataFrame:
    exploded = metrics.select("run_date", explode(column).alias("entry"))
    return exploded.filter("entry is not null").select("run_date", "entry.*")


def compute_daily_totals(metrics: DataFrame) -> DataFrame:
    """Compute each date's totals and the unweighted mean of its batches' processing times."""
    sums = (F.sum(name).alias(name) for name in TOTALS)
    return metrics.groupBy("run_date").agg(
        *sums, avg("avg_processing_time").alias("avg_processing_time")
    )


def count_daily_errors(metrics: DataFrame) -> DataFrame:
    """Count failures per date and error type. Null error types form their own group."""
    return (
        _explode_entries(metrics, "errors")
        .groupBy("run_date", "error_type")
        .agg(F.sum("count").alias("error_count"))
    )


def _collect_sorted_list(value: Column, *order: Column) -> Column:
    """Aggregate values into an array sorted by ``order``, ascending with nulls last."""
    sort_keys = (part for key in order for part in (key.isNull(), key))
    return sort_array(collect_list(struct(*sort_keys, value.alias("value"))))["value"]


def build_daily_report(metrics: DataFrame) -> DataFrame:
    """Build one row per date with totals, errors by descending frequency, and every batch's source records.

    Identical source records are pre-aggregated into counts before the shuffle and expanded only in the final row.
    """
    error = struct("error_type", col("error_count").alias("count"))
    errors = (
        count_daily_errors(metrics)
        .groupBy("run_date")
        .agg(
            _collect_sorted_list(error, -col("error_count"), col("error_type")).alias(
                "error_summary"
            )
        )
    )
    counts = _collect_sorted_list(
        struct("source", "success_rate", "count"), col("source"), col("success_rate")
    )
    expand_expr = "flatten(transform(counted, s -> array_repeat(struct(s.source, s.success_rate), int(s.count))))"
    sources = (
        _explode_entries(metrics, "source_stats")
        .groupBy("run_date", "source", "success_rate")
        .count()
        .groupBy("run_date")
        .agg(counts.alias("counted"))
        .selectExpr("run_date", f"{expand_expr} as source_stats_summary")
    )
    return (
        compute_daily_totals(metrics)
        .join(errors, "run_date", "left")
        .join(sources, "run_date", "left")
    )


def with_json_summaries(report: DataFrame) -> DataFrame:
    """Serialize the report's two summary arrays to JSON strings for publishing."""
    summary_cols = ("error_summary", "source_stats_summary")
    return report.withColumns(
        {name: to_json(name, {"ignoreNullFields": "false"}) for name in summary_cols}
    )


def with_parsed_summaries(report: DataFrame) -> DataFrame:
    """Parse the summaries serialized by ``with_json_summaries``. A malformed summary becomes null."""
    parse_args = {
        "error_summary": (ERROR_LIST, "error_type"),
        "source_stats_summary": (SOURCE_LIST, "source"),
    }
    return report.withColumns(
        {name: parse_json_records(name, *args) for name, args in parse_args.items()}
    )


def explode_summaries(report: DataFrame) -> DataFrame:
    """Explode the report's two summary arrays into one row per element."""

    def explode_summary(kind: str, column: str) -> DataFrame:
        exploded = report.select("run_date", inline(column).alias("name", "amount"))
        return exploded.select(
            "run_date", lit(kind).alias("kind"), "name", col("amount").cast("double")
        )

    return explode_summary("error", "error_summary").union(
        explode_summary("source", "source_stats_summary")
    )


def compute_error_distribution(metrics: DataFrame) -> DataFrame:
    """Return the failure count for each non-null error type and the number of dates on which it occurred."""
    total = coalesce(F.sum("error_count"), lit(0))
    daily_errors = count_daily_errors(metrics).filter("error_type is not null")
    return daily_errors.groupBy("error_type").agg(
        total.alias("error_count"), count("*").alias("dates_seen")
    )


def compute_source_reliability(metrics: DataFrame) -> DataFrame:
    """Compute each source's mean success rate and reliability tier. Batches are weighted equally regardless of size."""
    return (
        _explode_entries(metrics, "source_stats")
        .dropna(subset=["source", "success_rate"])
        .groupBy("source")
        .agg(count("*").alias("batches"), avg("success_rate").alias("success_rate"))
        .withColumns(
            {
                "success_percent": col("success_rate") * 100,
                "tier": reliability_tier("success_rate"),
            }
        )
    )


def get_least_reliable_sources(sources: DataFrame, limit: int = 20) -> DataFrame:
    """Return the rows from ``compute_source_reliability`` with the lowest nonzero success rates."""
    rates = sources.select(
        round_for_comparison("success_rate").alias("rate"),
        "source",
        "success_percent",
        "tier",
    )
    worst = rates.filter("rate > 0").orderBy("rate", "source").limit(limit)
    ranked = worst.select(posexplode(sort_array(collect_list(struct(*worst.columns)))))
    return ranked.selectExpr(
        "pos + 1 as place", "col.source", "col.success_percent", "col.tier"
    )


def compute_health_alerts(metrics: DataFrame) -> DataFrame:
    """Return each date's failure rate and processing time with their rolling baselines and alert flags."""
    # Batches are aggregated to one row per date first, so the number of dates bounds this unpartitioned window.
    baseline_window = Window.orderBy("run_date").rowsBetween(-BASELINE_DATES, -1)

    def exceeds_threshold(metric: str, baseline: str) -> Column:
        return (
            round_for_comparison(metric)
            > round_for_comparison(col(baseline) * ALERT_FACTOR)
        ).eqNullSafe(True)

    failure_rate = try_divide("failed_scrapes", "total_articles")
    return (
        compute_daily_totals(metrics)
        .select("run_date", failure_rate.alias("failure_rate"), "avg_processing_time")
        .withColumn("usual_failure_rate", avg("failure_rate").over(baseline_window))
        .withColumn(
            "usual_processing_time", avg("avg_processing_time").over(baseline_window)
        )
        .withColumn(
            "failure_alert", exceeds_threshold("failure_rate", "usual_failure_rate")
        )
        .withColumn(
            "slow_alert",
            exceeds_threshold("avg_processing_time", "usual_processing_time"),
        )
    )


def daily_tallies(metrics: DataFrame) -> DataFrame:
    """Aggregate each date into one totals row (``is_total``) and one count row per non-null error type.

    A streaming query can update only one aggregation, so this one computes everything ``daily_health`` needs.
    """
    errors_expr = (
        "filter(coalesce(errors, array()), error -> error.error_type is not null)"
    )
    entries = f"posexplode(array_prepend({errors_expr}, struct('' as error_type, 0L as count))) as (position, entry)"
    return (
        metrics.selectExpr("run_date", *TOTALS, "avg_processing_time", entries)
        .groupBy("run_date", expr("position = 0 as is_total"), "entry.error_type")
        .agg(
            count("*").alias("batches"),
            *(F.sum(name).alias(name) for name in TOTALS),
            avg("avg_processing_time").alias("avg_processing_time"),
            expr("sum(coalesce(entry.count, 0)) as error_count"),
        )
    )


def daily_health(daily_counts: DataFrame) -> DataFrame:
    """Return each date's totals and most frequent error type, breaking ties by ascending name."""
    metric_cols = ("batches", *TOTALS, "avg_processing_time")
    totals = (
        expr(f"max({name}) filter (where is_total) as {name}") for name in metric_cols
    )
    top_error = expr(
        "min(struct(-error_count as negated_count, error_type)) filter (where not is_total)"
    )
    return daily_counts.groupBy("run_date").agg(
        *totals,
        top_error["error_type"].alias("top_error"),
        (-top_error["negated_count"]).alias("top_error_count"),
    )
