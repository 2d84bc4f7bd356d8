"""Audit-table jobs over the refresh step outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars.operators import audit as au
from pricebars.sources.tables import read_table


def _steps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "step_outcomes")


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_log(_steps(spark, root))


def steps_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    return au.steps_to_rerun(_steps(spark, root))


def step_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return au.step_duration_stats(_steps(spark, root))


def approx_step_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return au.approx_step_duration_quantiles(_steps(spark, root))


def run_status_daily(spark: SparkSession, root: str) -> DataFrame:
    return au.run_status_daily(_steps(spark, root))
