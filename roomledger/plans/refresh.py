"""Materializing the standard reports as tables, or registering them as views, for downstream queries."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomledger.defaults import AS_OF
from roomledger.plans.resume import ReleaseCheckpoint
from roomledger.quality.profile import row_counts
from roomledger.reports import (
    feedback,
    guests,
    maintenance,
    payments,
    payroll,
    rentals,
    rooms,
    services,
    staff,
    supplies,
)
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release

DATED_REPORTS = (
    staff.employee_details,
    guests.guest_profile,
    rooms.room_status,
    payments.payment_by_demographic,
)
UNDATED_REPORTS = (
    payroll.employee_payroll,
    supplies.supply_summary,
    supplies.weekly_supply_usage,
    supplies.rental_supply_usage,
    payments.monthly_payment_by_nationality,
    payments.top_monthly_transactions,
    rentals.monthly_rental_frequency,
    rentals.branch_rental_summary,
    rentals.reservation_details,
    services.room_service_detail,
    maintenance.inspection_maintenance,
    staff.branch_contacts,
    feedback.guest_feedback,
)


def get_standard_reports(
    db: Database, as_of: datetime
) -> dict[str, Callable[[], DataFrame]]:
    dated_builders = {
        report.__name__: partial(report, db.spark, db, as_of=as_of)
        for report in DATED_REPORTS
    }
    return dated_builders | {
        report.__name__: partial(report, db.spark, db) for report in UNDATED_REPORTS
    }


def create_views(db: Database, *, as_of: datetime = AS_OF) -> None:
    """Register every standard report as a temporary view of the same name, for use in `spark.sql`."""
    for name, build_report in get_standard_reports(db, as_of).items():
        build_report().createOrReplaceTempView(name)


def report_refresh(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Materialize every standard report from a single database snapshot, and publish them in one release.

    A restarted run skips reports that were already written. Returns the row count of each stored report.
    """
    db = Database.open(spark, source)
    release = Release(spark, target, db, "report_refresh")
    checkpoint = ReleaseCheckpoint(release, db, as_of=as_of)
    builders = get_standard_reports(db, as_of)
    report_dfs = run_concurrently(
        spark, lambda name: checkpoint.table(name, builders[name]), builders
    )
    release.publish()
    return row_counts(dict(zip(builders, report_dfs)), "report")
