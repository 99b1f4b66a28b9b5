"""Reports on the health of the scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import health
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse


def read_report_batches(store: Warehouse) -> DataFrame:
    """Read the batch metrics for the dates that the health report covers."""
    return health.filter_latest_dates(store.read(tables.PROCESSING_METRICS))


def publish_report(store: Warehouse) -> DataFrame:
    """Overwrite ``processing_report``, serializing its two summaries as JSON, and return the stored table."""
    report = health.build_daily_report(read_report_batches(store))
    return store.replace(tables.PROCESSING_REPORT, health.with_json_summaries(report))


def processing_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish and return totals, processing time, errors and source stats for the latest 30 run dates."""
    return health.with_parsed_summaries(
        publish_report(Warehouse(spark, data_dir, work_dir))
    )


def report_summary_unpack(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the health report and explode its JSON summaries into error rows and source rows."""
    return health.explode_summaries(processing_report(spark, data_dir, work_dir))


def daily_error_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count scoring failures by date and error type over the full history."""
    return health.count_daily_errors(
        Warehouse(spark, data_dir, work_dir).read(tables.PROCESSING_METRICS)
    )


def error_type_distribution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count failures by error type over the dates of the health report."""
    return health.compute_error_distribution(
        read_report_batches(Warehouse(spark, data_dir, work_dir))
    )


def source_reliability(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each source's mean scoring success rate and reliability tier over the dates of the health report."""
    return health.compute_source_reliability(
        read_report_batches(Warehouse(spark, data_dir, work_dir))
    )


def worst_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, limit: int = 20
) -> DataFrame:
    """Return the least reliable sources with a nonzero success rate."""
    return health.get_least_reliable_sources(
        source_reliability(spark, data_dir, work_dir), limit
    )


def processing_health_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every run date, flagged if its failure rate or processing time far exceeds the trailing average."""
    return health.compute_health_alerts(
        Warehouse(spark, data_dir, work_dir).read(tables.PROCESSING_METRICS)
    )
