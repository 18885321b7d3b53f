"""The study's result tables as flat JSON records for a dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.plans import components, correlations, models, profiles, trends
from airlens.plans.panel import read_panel
from airlens.sources.sinks import flat_records, publish, write_table
from airlens.sources.stages import table_home
from airlens.sources.tables import CITIES, COUNTRIES, INDICATOR_CATALOG, INDICATOR_VALUES, READINGS, STATIONS

INPUTS = (READINGS, STATIONS, COUNTRIES, CITIES, INDICATOR_VALUES, INDICATOR_CATALOG)

# Field names that the dashboard reads for the columns of pearson_pairwise.
CORRELATION_FIELDS = {
    "feature": "indicator", "theme": "axis", "r": "correlation", "sig_05": "significant", "sig_01": "very_significant", "n": "n_observations",
}
SHOCK_YEARS = (2019, 2020)
SHOCK_PARAMETERS = ("pm25", "pm10", "no2")


def shock_changes(panel: DataFrame) -> DataFrame:
    """Per country and pollutant: the averages of the year before the shock and of its year, and the change in percent."""
    before, during = (F.max(F.when(F.col("year") == year, F.col("average"))).alias(f"val_{year}") for year in SHOCK_YEARS)
    rows = panel.where(F.col("parameter").isin(*SHOCK_PARAMETERS)).groupBy("country_code", "country_name", "parameter").agg(before, during)
    change = F.round(100 * (F.col("val_2020") - F.col("val_2019")) / F.col("val_2019"), 1)
    return rows.where("val_2019 > 0 AND val_2020 IS NOT NULL").withColumn("variation_pct", change)


def result_records_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One JSON record per result row, with its dataset.

    Every dataset is also written as JSON files, and so are the component loadings, the forest's importances and the
    comparison of the models, which the result leaves out.
    """
    def build(path: str) -> DataFrame:
        shown = {
            "correlations": flat_records(correlations.pearson_pairwise(spark, root), CORRELATION_FIELDS, false_when_null=("sig_05", "sig_01")),
            "temporal_global": flat_records(trends.global_trend(spark, root)),
            "covid_impact": flat_records(shock_changes(read_panel(spark, root))),
            "completude": flat_records(profiles.theme_completeness(spark, root)),
            "models": flat_records(models.holdout_evaluate(spark, root)),
        }
        files = {
            "loadings": flat_records(components.pca_top_loadings(spark, root)),
            "importances": flat_records(models.fit_forest(spark, root), zero_when_null=("importance",)),
            "comparison": flat_records(models.compare_models(spark, root)),
        }
        for name, rows in (shown | files).items():
            rows.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{path}/{name}")
        options = {"ignoreNullFields": "false"}
        records = [rows.select(F.lit(name).alias("dataset"), F.to_json(F.struct("*"), options).alias("record")) for name, rows in shown.items()]
        return write_table(reduce(DataFrame.unionByName, records), f"{path}/records")

    return publish(build, output, table_home(spark, "result_records_export", root, INPUTS), "records")
