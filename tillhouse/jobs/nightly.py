"""Nightly pipeline: full refresh, freshness check and serving load, with metrics persisted to the run log."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa

from tillhouse.functions.times import in_utc
from tillhouse.jobs.gold import record_alert, run_freshness_check
from tillhouse.jobs.refresh import StageFailedError, refresh_stages, run_stage
from tillhouse.jobs.serving import load_serving
from tillhouse.plans.gold import check_previous_day
from tillhouse.schemas import SERVING_TABLES
from tillhouse.sources.lake import Lake
from tillhouse.sources.location import Location
from tillhouse.sources.targets import ServingTarget

StageMetrics = dict[str, dict[str, int]]

# Convert the result of each refresh stage to named run log metrics.
_METRIC_EXTRACTORS = {
    "bronze": lambda counts: {
        f"{feed}_rows": row_count for feed, row_count in counts.items()
    },
    "silver": dict,
    "gold": lambda counts: {
        f"{mart}_rows": totals["row_count"] for mart, totals in counts.items()
    },
}


def run_nightly(
    raw: Location, lake: Lake, run_time: datetime, target: ServingTarget
) -> StageMetrics:
    """Refresh the lake, publish the marts if the freshness check passes, and log and return per-stage metrics.

    A failed stage or freshness check records an alert. If the check fails, the metrics have no `serving` stage
    and analysts keep the tables from the last successful run. The serving stage fails if the published store
    sales table has no rows for the day before the run. Metrics for completed stages are always logged.
    """
    run_date = in_utc(run_time).date()
    stage_metrics = {}
    try:
        for stage, counts in refresh_stages(raw, lake, run_time):
            stage_metrics[stage] = _METRIC_EXTRACTORS[stage](counts)
        check = run_stage(
            "gate", lambda: run_freshness_check(lake.gold, [run_date]).first().asDict()
        )
        stage_metrics["gate"] = {"previous_day_rows": check["row_count"]}
        if check["passed"]:
            rejected_counts = run_stage(
                "serving", lambda: _publish(lake, target, run_date)
            )
            stage_metrics["serving"] = {
                f"{mart}_held_back": row_count
                for mart, row_count in rejected_counts.items()
            }
    except StageFailedError as exc:
        record_alert(lake.gold, run_date, str(exc))
        _log_run_metrics(lake, run_date, {**stage_metrics, exc.stage: {"failed": 1}})
        raise
    _log_run_metrics(lake, run_date, stage_metrics)
    return stage_metrics


def _publish(lake: Lake, target: ServingTarget, run_date: date) -> dict[str, int]:
    rejected_counts = load_serving(lake.gold, target)
    check = check_previous_day(
        target.read(SERVING_TABLES["daily_store_sales"]), [run_date]
    ).first()
    if not check.passed:
        raise RuntimeError(f"all store sales of {check.checked_date} were held back")
    return rejected_counts


def _log_run_metrics(lake: Lake, run_date: date, stage_metrics: StageMetrics) -> None:
    records = [
        {"stage": stage, "metric": metric, "value": value}
        for stage, metrics in stage_metrics.items()
        for metric, value in metrics.items()
    ]
    lake.run_log.replace_partition(
        run_date, lake.folder.spark.createDataFrame(pa.Table.from_pylist(records))
    )
