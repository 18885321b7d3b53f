"""Regression of PM2.5 on the indicators: linear models, trees and their evaluation.

The model input is table A's countries with a PM2.5 value; the features are
indicator codes.  Preparation (median fill, standardisation) is always fitted
on the training rows of each split.  Splits are groups: a row appears once per
group that trains or tests on it, so hold-out, k-fold and leave-one-out
evaluations are the same grouped aggregates (per-group Gram matrices) and the
Spark driver only solves p × p systems.  Trees use Spark MLlib on the prepared
vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.operators.correlate import map_values
from airlens.operators.design import (GROUP, apply_prep, collect_systems, fit_linear, fit_prep, gram,
                                      keep_variables)
from airlens.operators.ranks import global_positions
from airlens.plans.bases import read_analysis_base
from airlens.sources.stages import materialize

TARGET = "pollution_pm25"
INTERCEPT = "(intercept)"
LINEAR_MODELS = ("ols", "ridge", "lasso")
SEED = 42


@dataclass
class ModelInput:
    rows: DataFrame      # (row, y, pos): target rows, 1-based position in country_code order
    long: DataFrame      # (row, variable, value) of the feature columns
    names: list[str]
    variables: DataFrame
    n: int


def model_input(spark: SparkSession, root: str, min_non_null: int = 5) -> ModelInput:
    a = read_analysis_base(spark, root).where(F.col(TARGET).isNotNull())
    rows = global_positions(a.select(F.col("country_code").alias("row"), F.col(TARGET).cast("double").alias("y")),
                            ["row"], "pos")
    long = a.select(F.col("country_code").alias("row"), F.explode(map_values("indicators")).alias("_e")).select(
        "row", F.col("_e.k").alias("variable"), F.col("_e.v").alias("value"))
    names = sorted(r["variable"] for r in keep_variables(long, min_non_null).collect())
    variables = spark.createDataFrame([(v,) for v in names], "variable string")
    long = long.join(variables, "variable", "left_semi")
    return ModelInput(rows, long, names, variables, a.count())


# --- splits: (_g, row, role) --------------------------------------------------------------------------------

def split_all(inp: ModelInput) -> DataFrame:
    return inp.rows.select(F.lit(0).alias(GROUP), "row", F.lit("train").alias("role"))


def split_holdout(inp: ModelInput, every: int = 5) -> DataFrame:
    """Positions every, 2·every, … (1-based, in country_code order) test; the rest train."""
    role = F.when(F.col("pos") % every == 0, "test").otherwise("train")
    return inp.rows.select(F.lit(0).alias(GROUP), "row", role.alias("role"))


def fold_bounds(n: int, folds: int) -> list[int]:
    """End positions (1-based, inclusive) of contiguous folds; the first n mod folds are one row longer."""
    sizes = [n // folds + (1 if i < n % folds else 0) for i in range(folds)]
    return list(np.cumsum(sizes))


def split_folds(inp: ModelInput, folds: int) -> DataFrame:
    """One group per fold: its rows test, all other rows train."""
    ends = fold_bounds(inp.n, folds)
    fold_of = F.lit(folds - 1)
    for i in reversed(range(folds)):
        fold_of = F.when(F.col("pos") <= int(ends[i]), F.lit(i)).otherwise(fold_of)
    f = inp.rows.select("row", fold_of.alias("_f"))
    ids = inp.rows.sparkSession.range(folds).select(F.col("id").cast("int").alias(GROUP))
    return f.crossJoin(F.broadcast(ids)).select(
        GROUP, "row", F.when(F.col("_f") == F.col(GROUP), "test").otherwise("train").alias("role"))


def split_leave_one_out(inp: ModelInput) -> DataFrame:
    """One group per row: that row tests, all others train."""
    g = inp.rows.select(F.col("pos").cast("int").alias(GROUP), F.col("row").alias("_held"))
    return g.crossJoin(inp.rows.select("row")).select(
        GROUP, "row", F.when(F.col("row") == F.col("_held"), "test").otherwise("train").alias("role"))


# --- fitting --------------------------------------------------------------------------------------------------

def prepared(inp: ModelInput, split: DataFrame) -> DataFrame:
    """(_g, row, role, variable, z): every split row standardised with its group's training statistics."""
    train = split.where(F.col("role") == "train").select(GROUP, "row")
    stats = fit_prep(train.join(inp.long, "row"), train, inp.variables)
    z = apply_prep(inp.long, split.select(GROUP, "row"), stats, inp.variables)
    # Read by the Gram aggregate and again by the predictions: computed once.
    return materialize(z.join(split, [GROUP, "row"]))


def linear_fits(inp: ModelInput, split: DataFrame, models=("ols",), alpha: dict | None = None):
    """Per group and model: coefficients (dict variable → w) and intercept, plus the prepared rows."""
    z = prepared(inp, split)
    ztr = z.where(F.col("role") == "train").select(GROUP, "row", "variable", "z")
    ytr = split.where(F.col("role") == "train").join(inp.rows, "row").select(GROUP, "row", "y")
    zz, zy = gram(ztr, ytr)
    systems = collect_systems(zz, zy, inp.names)
    coefs = {}
    for g, (xtx, xty, ybar, n) in systems.items():
        for m in models:
            w = fit_linear(xtx, xty, int(n), m, (alpha or {}).get(m))
            coefs[(g, m)] = (dict(zip(inp.names, map(float, w))), float(ybar))
    return coefs, z


def predictions(spark: SparkSession, coefs: dict, z: DataFrame, inp: ModelInput) -> DataFrame:
    """(_g, model, row, role, y, pred) for every prepared row of every fitted group."""
    w = spark.createDataFrame([(int(g), m, v, c) for (g, m), (ws, _) in coefs.items() for v, c in ws.items()],
                              f"{GROUP} int, model string, variable string, w double")
    b = spark.createDataFrame([(int(g), m, b0) for (g, m), (_, b0) in coefs.items()],
                              f"{GROUP} int, model string, b0 double")
    rows = z.select(GROUP, "row", "role").distinct().join(F.broadcast(b), GROUP)
    contrib = z.join(F.broadcast(w), [GROUP, "variable"]).groupBy(GROUP, "model", "row").agg(
        F.sum(F.col("z") * F.col("w")).alias("_s"))
    return rows.join(contrib, [GROUP, "model", "row"], "left").join(inp.rows.select("row", "y"), "row").select(
        GROUP, "model", "row", "role", "y", (F.col("b0") + F.coalesce("_s", F.lit(0.0))).alias("pred"))


def scores(pred: DataFrame, by: list[str]) -> DataFrame:
    """Per group: n, R² around the rows' own mean, RMSE and MAE."""
    m = pred.groupBy(*by).agg(F.avg("y").alias("_ym"))
    e = pred.join(m, by).groupBy(*by).agg(
        F.count("*").alias("n"), F.sum((F.col("y") - F.col("pred")) ** 2).alias("_sse"),
        F.sum((F.col("y") - F.col("_ym")) ** 2).alias("_sst"), F.avg(F.abs(F.col("y") - F.col("pred"))).alias("mae"))
    return e.select(*by, "n", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                    F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae")


def _coef_table(spark: SparkSession, inp: ModelInput, model: str, min_n: int, ranked: bool) -> DataFrame:
    schema = "feature string, coefficient double" + (", rank int" if ranked else "")
    if inp.n < min_n:
        return spark.createDataFrame([], schema)
    coefs, _ = linear_fits(inp, split_all(inp), (model,))
    ws, b0 = coefs[(0, model)]
    rows = [(f, c) for f, c in ws.items()]
    df = spark.createDataFrame(rows + [(INTERCEPT, b0)], "feature string, coefficient double")
    if not ranked:
        return df
    w = Window.orderBy(F.desc(F.abs("coefficient")), "feature")
    feats = df.where(F.col("feature") != INTERCEPT).withColumn("rank", F.row_number().over(w).cast("int"))
    return feats.unionByName(df.where(F.col("feature") == INTERCEPT).withColumn("rank", F.lit(None).cast("int")))


def fit_ols(spark: SparkSession, root: str, min_n: int = 10) -> DataFrame:
    """Least-squares regression of PM2.5 on the indicators (minimum-norm), coefficients ranked by magnitude."""
    return _coef_table(spark, model_input(spark, root), "ols", min_n, ranked=True)


def fit_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge regression of PM2.5 on standardised indicators with penalty 1."""
    return _coef_table(spark, model_input(spark, root), "ridge", 1, ranked=False)


def fit_lasso(spark: SparkSession, root: str) -> DataFrame:
    """Lasso regression of PM2.5 on standardised indicators with penalty 0.1 (coordinate descent)."""
    return _coef_table(spark, model_input(spark, root), "lasso", 1, ranked=False)


# --- evaluation --------------------------------------------------------------------------------------------------

def holdout_evaluate(spark: SparkSession, root: str, min_n: int = 15, models=("ols", "ridge")) -> DataFrame:
    """Train and test fit of the linear models on the every-fifth-row split, with the gap."""
    inp = model_input(spark, root)
    schema = "model string, r2_train double, r2_test double, gap double, rmse_test double, mae_test double"
    if inp.n < min_n:
        return spark.createDataFrame([], schema)
    coefs, z = linear_fits(inp, split_holdout(inp), models)
    s = scores(predictions(spark, coefs, z, inp), ["model", "role"])
    tr = s.where(F.col("role") == "train").select("model", F.col("r2").alias("r2_train"))
    te = s.where(F.col("role") == "test").select("model", F.col("r2").alias("r2_test"),
                                                 F.col("rmse").alias("rmse_test"), F.col("mae").alias("mae_test"))
    return tr.join(te, "model").select("model", "r2_train", "r2_test", (F.col("r2_train") - F.col("r2_test"))
                                       .alias("gap"), "rmse_test", "mae_test")


def cross_validate(spark: SparkSession, root: str, max_folds: int = 5, models=("ols", "ridge")) -> DataFrame:
    """Contiguous-fold cross-validated R² (mean, population σ) and mean MAE of the linear models."""
    inp = model_input(spark, root)
    folds = min(max_folds, inp.n - 1)
    if folds < 2:
        return spark.createDataFrame([], "model string, folds int, mean_r2 double, std_r2 double, mean_mae double")
    coefs, z = linear_fits(inp, split_folds(inp, folds), models)
    s = scores(predictions(spark, coefs, z, inp).where(F.col("role") == "test"), [GROUP, "model"])
    return s.groupBy("model").agg(F.avg("r2").alias("mean_r2"), F.stddev_pop("r2").alias("std_r2"),
                                  F.avg("mae").alias("mean_mae")).select(
        "model", F.lit(folds).alias("folds"), "mean_r2", "std_r2", "mean_mae")


def leave_one_out(spark: SparkSession, root: str, models=("ols", "ridge")) -> DataFrame:
    """Pooled leave-one-out R² and MAE, every fit refitting its preparation on the other rows."""
    inp = model_input(spark, root)
    if inp.n < 3:
        return spark.createDataFrame([], "model string, n int, r2 double, mae double")
    coefs, z = linear_fits(inp, split_leave_one_out(inp), models)
    p = predictions(spark, coefs, z, inp).where(F.col("role") == "test")
    ybar = inp.rows.agg(F.avg("y").alias("_ym"))
    return p.crossJoin(F.broadcast(ybar)).groupBy("model").agg(
        F.count("*").cast("int").alias("n"),
        (1 - F.sum((F.col("y") - F.col("pred")) ** 2) / F.sum((F.col("y") - F.col("_ym")) ** 2)).alias("r2"),
        F.avg(F.abs(F.col("y") - F.col("pred"))).alias("mae"))


def residual_report(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Residuals of the least-squares fit on all rows: the five largest flagged, mean and sample σ repeated."""
    inp = model_input(spark, root)
    coefs, z = linear_fits(inp, split_all(inp), ("ols",))
    p = predictions(spark, coefs, z, inp).select(F.col("row").alias("country_code"), F.col("y").alias("actual"),
                                                 F.col("pred").alias("predicted"))
    p = p.withColumn("residual", F.col("actual") - F.col("predicted"))
    w = Window.orderBy(F.desc(F.abs("residual")), "country_code")
    stats = p.agg(F.avg("residual").alias("mean_residual"), F.stddev_samp("residual").alias("std_residual"))
    return p.withColumn("top5", F.row_number().over(w) <= top).crossJoin(F.broadcast(stats))


# --- trees (Spark MLlib) ------------------------------------------------------------------------------------------

def vectors(z: DataFrame, inp: ModelInput) -> DataFrame:
    """(_g, row, role, y, features) with the prepared values in feature order as an MLlib vector."""
    idx = inp.variables.sparkSession.createDataFrame([(i, v) for i, v in enumerate(inp.names)],
                                                     "idx int, variable string")
    arr = z.join(F.broadcast(idx), "variable").groupBy(GROUP, "row", "role").agg(
        F.array_sort(F.collect_list(F.struct("idx", "z"))).alias("_v"))
    return arr.join(inp.rows.select("row", "y"), "row").select(
        GROUP, "row", "role", "y", array_to_vector(F.transform("_v", lambda e: e["z"])).alias("features"))


def tree_learner(kind: str):
    if kind == "tree":
        return DecisionTreeRegressor(maxDepth=5, seed=SEED, labelCol="y")
    if kind == "forest":
        return RandomForestRegressor(numTrees=100, maxDepth=5, seed=SEED, labelCol="y", featureSubsetStrategy="all")
    if kind == "gbt":
        return GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, seed=SEED, labelCol="y", lossType="squared")
    raise ValueError(kind)


def _all_vectors(spark: SparkSession, root: str):
    inp = model_input(spark, root)
    z = prepared(inp, split_all(inp))
    return inp, materialize(vectors(z, inp))


def _importances(spark: SparkSession, names: list[str], model) -> DataFrame:
    imp = model.featureImportances.toArray()
    df = spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), "feature")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def fit_tree(spark: SparkSession, root: str, levels: int = 3) -> DataFrame:
    """Regression tree of depth 5 for PM2.5; its top levels as a rule table (heap-numbered nodes)."""
    inp, vec = _all_vectors(spark, root)
    model = tree_learner("tree").fit(vec)
    rules = []

    def walk(node, node_id: int, depth: int) -> None:
        if depth >= levels:
            return
        is_leaf = node.getClass().getSimpleName() == "LeafNode"
        if is_leaf:
            rules.append((node_id, depth, None, None, float(node.prediction()), True))
            return
        split = node.split()
        rules.append((node_id, depth, inp.names[split.featureIndex()], float(split.threshold()),
                      float(node.prediction()), False))
        walk(node.leftChild(), 2 * node_id, depth + 1)
        walk(node.rightChild(), 2 * node_id + 1, depth + 1)

    walk(model._java_obj.rootNode(), 1, 0)
    return spark.createDataFrame(rules, "node int, depth int, feature string, threshold double, prediction double, "
                                        "leaf boolean")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 100 trees, depth 5, seed 42: ranked impurity importances."""
    inp, vec = _all_vectors(spark, root)
    return _importances(spark, inp.names, tree_learner("forest").fit(vec))


def fit_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees, 100 rounds, depth 3, squared loss, seed 42: importances and training R²."""
    inp, vec = _all_vectors(spark, root)
    model = tree_learner("gbt").fit(vec)
    fit = scores(model.transform(vec).withColumnRenamed("prediction", "pred"), [GROUP]).select(
        F.col("r2").alias("r2_train"))
    return _importances(spark, inp.names, model).crossJoin(fit)


def compare_models(spark: SparkSession, root: str, max_folds: int = 5) -> DataFrame:
    """Leaderboard of the six models by hold-out test R², with their contiguous-fold cross-validated R²."""
    inp = model_input(spark, root)
    out_schema = "model string, r2_test double, rmse_test double, mae_test double, cv_r2 double, rank int"
    if inp.n < 15:
        return spark.createDataFrame([], out_schema)
    folds = min(max_folds, inp.n - 1)
    coefs, z = linear_fits(inp, split_holdout(inp), LINEAR_MODELS)
    pred = predictions(spark, coefs, z, inp).where(F.col("role") == "test").select(GROUP, "model", "y", "pred")
    vec = materialize(vectors(z, inp))  # every tree model reads them many times
    for kind in ("tree", "forest", "gbt"):
        m = tree_learner(kind).fit(vec.where(F.col("role") == "train"))
        pred = pred.unionByName(m.transform(vec.where(F.col("role") == "test")).select(
            GROUP, F.lit(kind).alias("model"), "y", F.col("prediction").alias("pred")))
    hold = scores(pred, [GROUP, "model"]).select("model", F.col("r2").alias("r2_test"),
                                                 F.col("rmse").alias("rmse_test"), F.col("mae").alias("mae_test"))
    coefs, z = linear_fits(inp, split_folds(inp, folds), LINEAR_MODELS)
    cv_pred = predictions(spark, coefs, z, inp).where(F.col("role") == "test").select(GROUP, "model", "y", "pred")
    # Tree models are refitted per fold by MLlib, on the same contiguous folds and preparation.
    cv_vec = materialize(vectors(z, inp))
    for kind in ("tree", "forest", "gbt"):
        for g in range(folds):
            part = cv_vec.where(F.col(GROUP) == g)
            m = tree_learner(kind).fit(part.where(F.col("role") == "train"))
            cv_pred = cv_pred.unionByName(m.transform(part.where(F.col("role") == "test")).select(
                GROUP, F.lit(kind).alias("model"), "y", F.col("prediction").alias("pred")))
    cv = scores(cv_pred, [GROUP, "model"]).groupBy("model").agg(F.avg("r2").alias("cv_r2"))
    w = Window.orderBy(F.desc_nulls_last("r2_test"), "model")
    return hold.join(cv, "model", "left").withColumn("rank", F.row_number().over(w).cast("int"))


def permutation_importance(spark: SparkSession, root: str, repeats: int = 10) -> DataFrame:
    """Mean fall in R² of the least-squares fit over all rows when one feature's values are shuffled."""
    inp = model_input(spark, root)
    split = split_all(inp)
    coefs, z = linear_fits(inp, split, ("ols",))
    ws, b0 = coefs[(0, "ols")]
    w = spark.createDataFrame(list(ws.items()), "variable string, w double")
    ztr = z.where(F.col("role") == "train").select("row", "variable", "z").join(F.broadcast(w), "variable")
    base = ztr.groupBy("row").agg((F.lit(b0) + F.sum(F.col("z") * F.col("w"))).alias("pred")).join(
        inp.rows.select("row", "y"), "row")
    reps = spark.range(repeats).select(F.col("id").cast("int").alias("rep"))
    # A seeded permutation per (feature, repeat): rows in key order take the values of rows in hash order.
    keyed = ztr.crossJoin(F.broadcast(reps))
    by_key = Window.partitionBy("variable", "rep").orderBy("row")
    by_hash = Window.partitionBy("variable", "rep").orderBy(F.xxhash64("row", "variable", "rep", F.lit(SEED)), "row")
    src = keyed.select("variable", "rep", F.row_number().over(by_hash).alias("_p"), F.col("z").alias("_zp"))
    dst = keyed.select("variable", "rep", "row", "z", "w", F.row_number().over(by_key).alias("_p"))
    perm = dst.join(src, ["variable", "rep", "_p"]).join(base, "row").select(
        "variable", "rep", "y", (F.col("pred") + F.col("w") * (F.col("_zp") - F.col("z"))).alias("pred"))
    base_r2 = scores(base.withColumn(GROUP, F.lit(0)), [GROUP]).select(F.col("r2").alias("_base"))
    r2 = scores(perm, ["variable", "rep"]).crossJoin(F.broadcast(base_r2))
    out = r2.groupBy("variable").agg(F.avg(F.col("_base") - F.col("r2")).alias("mean_drop"),
                                     F.stddev_pop(F.col("_base") - F.col("r2")).alias("std_drop"))
    rank = Window.orderBy(F.desc("mean_drop"), "variable")
    return out.select(F.col("variable").alias("feature"), "mean_drop", "std_drop",
                      F.row_number().over(rank).cast("int").alias("rank"))


def importance_consensus(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Features ranked by the sum of their 0-based coefficient-magnitude rank and forest-importance rank."""
    inp, vec = _all_vectors(spark, root)
    coefs, _ = linear_fits(inp, split_all(inp), ("ols",))
    ws, _ = coefs[(0, "ols")]
    c = spark.createDataFrame(list(ws.items()), "feature string, coefficient double")
    c = c.withColumn("coef_rank", F.row_number().over(Window.orderBy(F.desc(F.abs("coefficient")), "feature")) - 1)
    f = _importances(spark, inp.names, tree_learner("forest").fit(vec)).withColumn(
        "forest_rank", F.col("rank") - 1).drop("rank")
    j = c.join(f, "feature").withColumn("score", F.col("coef_rank") + F.col("forest_rank"))
    w = Window.orderBy("score", "feature")
    return j.select("feature", "coefficient", "importance", F.col("coef_rank").cast("int"),
                    F.col("forest_rank").cast("int"), F.col("score").cast("int"),
                    F.row_number().over(w).cast("int").alias("rank")).withColumn("top5", F.col("rank") <= top)
