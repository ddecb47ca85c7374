"""Compute speedup, sizeup and scaleup curves from clustering benchmark logs."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from clumpwise.sources.job_files import report_counts
from clumpwise.sources.run_logs import RUN_FIELDS, parse_runs
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import write_table


@dataclass(frozen=True)
class ScalingCurve:
    """A baseline setting, with SQL expressions for the measured and ideal mean runtime ratios."""

    baseline: dict[str, float]
    ratio: str
    ideal: str


# Speedup varies the core count, sizeup varies the data size, and scaleup grows both proportionally.
CURVES = {
    "speedup": ScalingCurve(
        {"cores": 1}, "try_divide(baseline, mean_runtime)", "double(cores)"
    ),
    "sizeup": ScalingCurve(
        {"percentage": 0.1}, "try_divide(mean_runtime, baseline)", "10 * percentage"
    ),
    "scaleup": ScalingCurve(
        {"cores": 1, "percentage": 0.1}, "try_divide(baseline, mean_runtime)", "1d"
    ),
}


def _compute_curve(totals: DataFrame, log_name: str, curve: ScalingCurve) -> DataFrame:
    mean_runtimes = (
        totals.filter(col("log_name") == log_name)
        .groupBy("log_name", *curve.baseline)
        .agg(
            F.sum("n_runs").alias("n_runs"),
            expr("sum(runtime) / sum(n_runs) AS mean_runtime"),
        )
    )
    is_baseline = " AND ".join(
        f"{key} = {value}d" for key, value in curve.baseline.items()
    )
    baseline_runtime = (
        mean_runtimes.filter(is_baseline).select(F.max("mean_runtime")).scalar()
    )
    return mean_runtimes.withColumn("baseline", baseline_runtime).withColumns(
        {"ratio": expr(curve.ratio), "ideal": expr(curve.ideal)}
    )


def run_scaling_report(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``scaling_curves``, partitioned by ``log_name``; unused settings are null."""
    totals = checkpoint(
        parse_runs(lines)
        .groupBy("log_name", "is_valid", "cores", "percentage")
        .agg(count("*").alias("n_runs"), F.sum("runtime").alias("runtime"))
    )
    is_usable = col("is_valid") & col("log_name").isin(*CURVES)
    n_skipped = totals.filter(~is_usable).selectExpr("nvl(sum(n_runs), 0)").first()[0]
    report_counts(lines.sparkSession, output_dir, "scaling", lines_skipped=n_skipped)
    curves = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            _compute_curve(totals.filter(is_usable), name, curve)
            for name, curve in CURVES.items()
        ),
    )
    columns = [
        "log_name",
        "cores",
        "percentage",
        "n_runs",
        "mean_runtime",
        "ratio",
        "ideal",
    ]
    return write_table(
        curves.select(columns), output_dir, "scaling_curves", ["log_name"]
    )


def run_log_load(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to ``runs`` and raw malformed lines to ``quarantined_lines``; return the union."""
    parsed = parse_runs(lines)
    runs = write_table(parsed.filter("is_valid").drop("raw_line"), output_dir, "runs")
    malformed = parsed.filter("NOT is_valid").drop(*RUN_FIELDS)
    quarantined = write_table(malformed, output_dir, "quarantined_lines")
    return runs.unionByName(quarantined.drop("raw_line"), allowMissingColumns=True)
