"""The refresh audit table and the reports built on it.

``step_outcomes`` holds what each refresh step did: one row per step per run, with
``raised`` telling whether an error reached the run. A run that stopped mid-step
has a row with NULL status for that step and no rows for the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.schemas import PROCEDURE_AUDIT_LOG, REFRESH_STEPS, RUN_STEP_NAME

AUDIT_COLUMNS = [f.name for f in PROCEDURE_AUDIT_LOG.fields]
STEP_COUNT = len(REFRESH_STEPS)


def duration_seconds(started, finished):
    """Whole milliseconds between the stamps, as seconds."""
    return (F.timestamp_diff("MILLISECOND", started, finished) / F.lit(1000.0)).cast("double")


def step_rows(steps: DataFrame) -> DataFrame:
    """Audit rows of the finished steps (exact repeats counted once)."""
    s = steps.dropDuplicates().where(F.col("status").isNotNull())
    return s.select(
        "run_id", "procedure_name", "started_at", "finished_at",
        duration_seconds(F.col("started_at"), F.col("finished_at")).alias("duration_seconds"),
        F.when(F.col("status") == "error", F.lit(None).cast("bigint"))
         .otherwise(F.col("rows_merged")).alias("rows_merged"),
        "status", "error_message", "step", "raised")


def run_rows(steps: DataFrame) -> DataFrame:
    """One summary row per run whose five steps all finished: 'error' when any
    step raised, with the raised steps' names in step order."""
    s = step_rows(steps)
    per_run = s.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("step").between(1, STEP_COUNT), F.col("step"))).alias("_done"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.array_sort(F.collect_set(F.when(F.col("raised"), F.struct("step", "procedure_name")))).alias("_raised"))
    failed = F.transform("_raised", lambda r: r["procedure_name"])
    any_failed = F.size("_raised") > 0
    return (per_run.where(F.col("_done") == STEP_COUNT)
            .select("run_id", F.lit(RUN_STEP_NAME).alias("procedure_name"), "started_at", "finished_at",
                    duration_seconds(F.col("started_at"), F.col("finished_at")).alias("duration_seconds"),
                    F.lit(None).cast("bigint").alias("rows_merged"),
                    F.when(any_failed, F.lit("error")).otherwise(F.lit("success")).alias("status"),
                    F.when(any_failed, F.concat(F.lit("Failed child procedures: "),
                                                F.array_join(failed, ", "))).alias("error_message")))


def audit_log(steps: DataFrame) -> DataFrame:
    """The audit table: every finished step and one row per completed run."""
    return step_rows(steps).select(*AUDIT_COLUMNS).unionByName(run_rows(steps))


def steps_to_rerun(steps: DataFrame) -> DataFrame:
    """Per run and step, why the step must run again: 'missing' (no row),
    'unfinished' (only NULL status) or 'error' (an error and no success)."""
    s = steps.dropDuplicates()
    status = s.groupBy("run_id", "step").agg(
        F.bool_or(F.coalesce(F.col("status") == "success", F.lit(False))).alias("_ok"),
        F.bool_or(F.coalesce(F.col("status") == "error", F.lit(False))).alias("_err"))
    names = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(n).alias("procedure_name"))
                      for i, n in REFRESH_STEPS])
    grid = (s.select("run_id").distinct()
            .select("run_id", F.explode(names).alias("_s"))
            .select("run_id", "_s.step", "_s.procedure_name"))
    x = grid.join(status, ["run_id", "step"], "left")
    reason = (F.when(F.col("_ok").isNull(), F.lit("missing"))
              .when(F.col("_ok"), F.lit(None))
              .when(F.col("_err"), F.lit("error"))
              .otherwise(F.lit("unfinished")))
    return (x.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("run_id", F.col("step").cast("int"), "procedure_name", "reason"))


def step_duration_stats(steps: DataFrame) -> DataFrame:
    """Per step name: runs, successes, errors, mean and longest duration, and the
    rows merged by its successes."""
    s = step_rows(steps)
    ok = F.col("status") == "success"
    return s.groupBy("procedure_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
        # Mean of whole milliseconds: an exact integer sum, one division.
        (F.avg(F.round(F.col("duration_seconds") * 1000).cast("bigint")) / F.lit(1000.0)).alias("mean_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
        F.sum(F.when(ok, F.col("rows_merged"))).cast("bigint").alias("total_rows_merged"))


def approx_step_duration_quantiles(steps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each step's duration, from a
    mergeable quantile sketch (rank error at most 1/accuracy)."""
    s = step_rows(steps)
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (s.groupBy("procedure_name").agg(q.alias("_q"))
            .select("procedure_name", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p95_seconds")))


def run_status_daily(steps: DataFrame) -> DataFrame:
    """Per UTC day of a run's first start: runs, succeeded, failed and stopped."""
    runs = steps.groupBy("run_id").agg(F.to_date(F.min("started_at")).alias("day"))
    summary = run_rows(steps).select("run_id", F.col("status").alias("_status"))
    x = runs.join(summary, "run_id", "left")
    st = F.col("_status")
    return x.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(st == "success", 1)).alias("succeeded"),
        F.count(F.when(st == "error", 1)).alias("failed"),
        F.count(F.when(st.isNull(), 1)).alias("stopped"))
