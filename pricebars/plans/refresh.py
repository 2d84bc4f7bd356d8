"""The scheduled indicator refresh and the nightly job around it.

A refresh run has five steps under one run id: the quality report, then four
column-subset merges into the indicator table (moving averages, RSI, MACD from the
stored averages, Bollinger bands). Each step writes its table and one audit row;
a failed step is audited and the later steps still run. A quality-step error is
audited but does not fail the run. Rerunning a run id resumes it: steps that
already succeeded under that id are skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricebars.operators import indicators as ind
from pricebars.operators import quality as q
from pricebars.operators.merge import merge_indicators
from pricebars.plans.bars import MOVING_AVERAGE_COLUMNS, moving_average_update
from pricebars.plans.clock import AS_OF, NOW, RUN_ID
from pricebars.plans.ingest import load_batch
from pricebars.schemas import PROCEDURE_AUDIT_LOG, REFRESH_STEPS, RUN_STEP_NAME
from pricebars.session import new_work_dir
from pricebars.sources import tables

RAISES = {name: name != "sp_data_quality" for _, name in REFRESH_STEPS}


def _merge_step(columns, update_of):
    def step(spark, root, ctx):
        since = ctx.get("since")
        update = update_of(spark, root, tables.read_table(spark, root, "technical_indicators"))
        years = None
        if since is not None:
            update = update.where(F.col("date") >= F.lit(since))
            years = range(since.year, 10_000)
        return tables.change_years(spark, root, "technical_indicators", years, lambda stored: merge_indicators(
            stored, update, columns, ctx["now"], with_touched=True))
    return step


def _quality_step(spark, root, ctx):
    # A run stopped between writing its findings and its audit row has them already.
    stored = tables.read_table(spark, root, "data_quality_report").where(F.col("run_id") == ctx["run_id"]).count()
    if stored:
        return stored
    prices = tables.read_table(spark, root, "raw_prices")
    findings = q.quality_report(prices, ctx["as_of"], ctx["run_id"], ctx["now"])
    obs = Observation(f"quality-{uuid.uuid4().hex[:8]}")
    findings = findings.observe(obs, F.count(F.lit(1)).alias("rows"))
    tables.write_table(findings, root, "data_quality_report", mode="append")
    return int(obs.get["rows"])


def _ma_update(spark, root, target):
    return moving_average_update(tables.read_table(spark, root, "raw_prices"))


def _rsi_update(spark, root, target):
    return ind.rsi(tables.read_table(spark, root, "raw_prices")).where(F.col("rsi_14").isNotNull())


def _macd_update(spark, root, target):
    return ind.macd_on_stored(target).dropDuplicates(["symbol", "date"])


def _bb_update(spark, root, target):
    return ind.bollinger(tables.read_table(spark, root, "raw_prices"))


STEPS = {
    "sp_data_quality": _quality_step,
    "sp_moving_averages": _merge_step(MOVING_AVERAGE_COLUMNS, _ma_update),
    "sp_rsi": _merge_step(["rsi_14"], _rsi_update),
    "sp_macd": _merge_step(["macd", "macd_signal", "macd_histogram"], _macd_update),
    "sp_bollinger_bands": _merge_step(["bb_upper", "bb_lower"], _bb_update),
}


def _clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _audit(spark, root, rows: list[dict]) -> None:
    df = spark.createDataFrame([tuple(r[f.name] for f in PROCEDURE_AUDIT_LOG.fields) for r in rows],
                               PROCEDURE_AUDIT_LOG)
    tables.write_table(df, root, "procedure_audit_log", mode="append")


def _duration(started: dt.datetime, finished: dt.datetime) -> float:
    return (finished - started) // dt.timedelta(milliseconds=1) / 1000.0


def _done_steps(spark, root, run_id) -> set[str]:
    log = tables.read_table(spark, root, "procedure_audit_log")
    rows = (log.where((F.col("run_id") == run_id) & (F.col("status") == "success"))
            .select("procedure_name").distinct().collect())
    return {r.procedure_name for r in rows}


def refresh(spark: SparkSession, root: str, as_of=AS_OF, now=NOW, run_id: str | None = None,
            steps: dict | None = None, since: dt.date | None = None) -> list[dict]:
    """Run (or resume) one refresh over the tables in ``root``; returns the audit
    rows written by this call.

    An indicator depends on earlier bars only. When no bar before ``since`` has changed, giving
    that date merges the rows from there on and leaves the files of earlier years as they are.
    """
    run_id = run_id or str(uuid.uuid4())
    ctx = {"as_of": as_of, "now": now, "run_id": run_id, "since": since}
    funcs = {**STEPS, **(steps or {})}
    tables.create_tables(spark, root)
    done = _done_steps(spark, root, run_id)
    if RUN_STEP_NAME in done:
        return []
    written, outcomes = [], {}
    run_started = _clock()
    for _, name in REFRESH_STEPS:
        if name in done:
            outcomes[name] = "success"
            continue
        started = _clock()
        try:
            merged = funcs[name](spark, root, ctx)
            status, message = "success", None
        except Exception as exc:
            merged, status = None, "error"
            message = f"{type(exc).__name__}: {exc}"
        finished = _clock()
        outcomes[name] = status
        row = {"run_id": run_id, "procedure_name": name, "started_at": started, "finished_at": finished,
               "duration_seconds": _duration(started, finished), "rows_merged": merged,
               "status": status, "error_message": message}
        _audit(spark, root, [row])
        written.append(row)
    failed = [n for _, n in REFRESH_STEPS if outcomes.get(n) == "error" and RAISES[n]]
    finished = _clock()
    summary = {"run_id": run_id, "procedure_name": RUN_STEP_NAME, "started_at": run_started,
               "finished_at": finished, "duration_seconds": _duration(run_started, finished),
               "rows_merged": None, "status": "error" if failed else "success",
               "error_message": ("Failed child procedures: " + ", ".join(failed)) if failed else None}
    _audit(spark, root, [summary])
    written.append(summary)
    return written


def indicator_refresh_run(spark: SparkSession, root: str, as_of=AS_OF, now=NOW, run_id=RUN_ID) -> DataFrame:
    """The indicator table after one refresh over the bars and indicators stored in
    ``root``; the run writes to a new store under the checkpoint folder."""
    store = new_work_dir(spark, "refresh")
    for name in ("raw_prices", "technical_indicators"):
        tables.share_table(spark, root, store, name)
    refresh(spark, store, as_of, now, run_id)
    return tables.read_table(spark, store, "technical_indicators")


def nightly(spark: SparkSession, store_root: str, landing_root: str, as_of=AS_OF, now=NOW,
            run_id: str | None = None) -> dict:
    """Load the landing into the store's bars, then refresh the indicators (even
    when the batch was empty)."""
    loaded = load_batch(spark, store_root, landing_root, now)
    audit = refresh(spark, store_root, as_of, now, run_id)
    return {"load": loaded, "audit": audit}


def nightly_ingest_and_refresh(spark: SparkSession, root: str, as_of=AS_OF, now=NOW,
                               run_id=RUN_ID) -> DataFrame:
    """The indicator table after the whole nightly job over the tables in ``root``."""
    store = new_work_dir(spark, "nightly")
    for name in ("raw_prices", "technical_indicators"):
        tables.share_table(spark, root, store, name)
    nightly(spark, store, root, as_of, now, run_id)
    return tables.read_table(spark, store, "technical_indicators")


def audit_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in PROCEDURE_AUDIT_LOG.fields) for r in rows],
                                 PROCEDURE_AUDIT_LOG)
