"""Entry points that run the study's jobs in order and report each stage.

Every stage writes its result table under the run's output folder.  A restart
with the same folder skips the stages whose table is complete; a failing stage
is reported and only the stages that read its output are marked failed too,
the others still run.  The stage report is written beside the tables.
"""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from airlens.plans import (bases, components, correlations, dimensions, models, panel, profiles, similarity,
                           trends)
from airlens.sources.sinks import export_records_json, write_table
from airlens.sources.stages import table_home
from airlens.sources.tables import fresh_dir, path_exists

LOGGER = logging.getLogger(__name__)
REPORT_SCHEMA = "stage string, position int, rows bigint, status string"
STUDY_INPUTS = ("air_readings", "station_listings", "countries", "geo_regions", "pollutants", "city_records",
                "indicator_values", "indicator_catalog")


@dataclass
class Stage:
    name: str
    job: Callable[[SparkSession, str], DataFrame]
    needs: Sequence[str] = field(default_factory=tuple)
    json: bool = False


def run_stages(spark: SparkSession, root: str, stages: Sequence[Stage], output: str,
               log: Callable[[str], None] | None = None) -> DataFrame:
    """Run the stages in order under `output`; return (and write) the stage report."""
    output = output.rstrip("/")
    status: dict[str, str] = {}
    report = []
    for pos, st in enumerate(stages, start=1):
        path = f"{output}/{st.name}"
        rows = None
        if any(status.get(d) == "failed" for d in st.needs):
            status[st.name] = "failed"
        elif path_exists(spark, path) and (not st.json or path_exists(spark, f"{path}_json")):
            status[st.name] = "skipped"
            rows = spark.read.parquet(path).count()
        else:
            try:
                result = write_table(st.job(spark, root), path)
                if st.json:
                    export_records_json(result, f"{output}/{st.name}_json")
                rows = result.count()
                status[st.name] = "ok"
            except Exception:  # a failed stage is reported, and the run goes on
                status[st.name] = "failed"
                (log or LOGGER.error)(f"stage {st.name} failed:\n{traceback.format_exc()}")
        report.append((st.name, pos, rows, status[st.name]))
    result = spark.createDataFrame(report, REPORT_SCHEMA)
    result.write.mode("overwrite").parquet(f"{output}/stage_report")
    return result


STUDY_STAGES = (
    Stage("air_quality_extract_job", panel.air_quality_extract_job),
    Stage("clean_city_records", dimensions.clean_city_records),
    Stage("city_country_rollup", dimensions.city_country_rollup, ("clean_city_records",)),
    Stage("indicator_long", dimensions.indicator_long),
    Stage("common_base", bases.common_base, ("city_country_rollup",)),
    Stage("theme_correlation_job", bases.theme_correlation_job, ("common_base", "indicator_long")),
    Stage("analysis_base", bases.analysis_base, ("city_country_rollup", "indicator_long")),
    Stage("describe_columns", profiles.describe_columns, ("analysis_base",)),
    Stage("spearman_tests", correlations.spearman_tests, ("analysis_base",)),
    Stage("pca_fit", components.pca_fit, ("analysis_base",)),
    Stage("pair_distances", similarity.pair_distances, ("analysis_base",)),
    Stage("knn_graph", similarity.knn_graph, ("pair_distances",)),
    Stage("knn_outliers", similarity.knn_outliers, ("pair_distances",)),
    Stage("holdout_evaluate", models.holdout_evaluate, ("analysis_base",)),
)

FUSION_STAGES = (
    Stage("fused_base", bases.fused_base),
    Stage("theme_completeness", profiles.theme_completeness, ("fused_base",)),
    Stage("pearson_pairwise", correlations.pearson_pairwise, ("fused_base",)),
    Stage("correlation_summary", correlations.correlation_summary, ("pearson_pairwise",)),
    Stage("global_trend", trends.global_trend),
    Stage("entity_trend", trends.entity_trend),
    Stage("independence_battery", correlations.independence_battery),
    Stage("pca_fit", components.pca_fit),
    Stage("pca_top_loadings", components.pca_top_loadings, ("pca_fit",)),
    Stage("holdout_evaluate", models.holdout_evaluate),
    Stage("cross_validate", models.cross_validate),
    Stage("dashboard_export", profiles.dashboard_export, json=True),
)


def main_study_run(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The whole study in order: extraction, dimensions, bases, theme jobs and analyses, with a stage report."""
    output = output or table_home(spark, "main_study_run", root, STUDY_INPUTS) or fresh_dir(spark, "main-study")
    return run_stages(spark, root, STUDY_STAGES, output)


def fusion_analysis_run(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fusion, advanced analyses and the serving export in order, with a stage report."""
    output = output or table_home(spark, "fusion_analysis_run", root, STUDY_INPUTS) or fresh_dir(
        spark, "fusion-analysis")
    return run_stages(spark, root, FUSION_STAGES, output)
