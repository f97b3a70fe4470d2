"""The daily build as a runnable job with a time budget.

Schedule it once a day at 06:00 UTC with the cluster's scheduler, for example
``0 6 * * *`` in a UTC crontab running ``python -m millrace.plans.daily <root>``.
Every Spark job of the build runs in one job group; when the budget (60 minutes by
default) runs out the group is cancelled, so an overrunning build stops instead of
colliding with the next day's run.
"""

from __future__ import annotations

import sys
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.quality import build_and_test_marts

BUDGET_MINUTES = 60


class BudgetExceeded(RuntimeError):
    pass


def run_daily_build(spark: SparkSession, root: str, budget_minutes: float = BUDGET_MINUTES) -> DataFrame:
    """Stage, test and rebuild the marts under ``root`` within ``budget_minutes``.

    Returns the assertion report; raises ``BudgetExceeded`` when the budget runs out.
    """
    sc = spark.sparkContext
    group = f"daily-build-{uuid.uuid4().hex[:8]}"
    expired = threading.Event()

    def cancel():
        expired.set()
        sc._jsc.sc().cancelJobGroupAndFutureJobs(group)

    timer = threading.Timer(budget_minutes * 60.0, cancel)
    sc.setJobGroup(group, f"daily build of {root}", interruptOnCancel=True)
    timer.start()
    try:
        report = build_and_test_marts(spark, root)  # runs its Spark jobs eagerly
    except Exception as exc:
        if expired.is_set():
            raise BudgetExceeded(f"daily build exceeded {budget_minutes} minutes") from exc
        raise
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)
    if expired.is_set():  # the budget ran out between two jobs
        raise BudgetExceeded(f"daily build exceeded {budget_minutes} minutes")
    return report


def main(argv: list[str]) -> int:
    from millrace.session import build_session
    if len(argv) != 2:
        print("usage: python -m millrace.plans.daily <landing root>", file=sys.stderr)
        return 2
    spark = build_session("millrace-daily-build")
    report = run_daily_build(spark, argv[1])
    report.show(30, truncate=False)
    failed = report.where("status = 'fail'").count()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
