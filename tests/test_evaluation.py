import pytest

from cardsentry.operators import evaluation as ev
from cardsentry.plans import evaluation as plans
from tests.frames import check_against_sql

CASES = [
    ("roc_curve", plans.run_roc_curve, plans.ROC_CURVE_SQL),
    ("roc_auc", plans.run_roc_auc, plans.ROC_AUC_SQL),
    ("pr_curve", plans.run_pr_curve, plans.PR_CURVE_SQL),
    ("average_precision", plans.run_average_precision, plans.AVERAGE_PRECISION_SQL),
    ("confusion_matrix", plans.run_confusion_matrix, plans.CONFUSION_MATRIX_SQL),
    ("classification_report", plans.run_classification_report, plans.CLASSIFICATION_REPORT_SQL),
    ("calibration_curve", plans.run_calibration_curve, plans.CALIBRATION_CURVE_SQL),
    ("brier_score", plans.run_brier_score, plans.BRIER_SCORE_SQL),
    ("cost_sweep", plans.run_cost_sweep, plans.COST_SWEEP_SQL),
    ("best_threshold", plans.run_best_threshold, plans.BEST_THRESHOLD_SQL),
    ("compare_models", plans.run_compare_models, plans.COMPARE_MODELS_SQL),
    ("decision_mix", plans.run_decision_mix, plans.DECISION_MIX_SQL),
    ("model_evaluation_report", plans.run_model_evaluation_report, plans.MODEL_EVALUATION_REPORT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_evaluation_matches_sql(spark, request, which, name, run, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(run(spark, data_dir), sql, data_dir, rel=1e-9, abs_tol=1e-12)


@pytest.fixture(scope="module")
def four_rows(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)]
    return spark.createDataFrame(rows, "model_name string, label int, score double")


def test_known_answers(four_rows):
    g = ["model_name"]
    assert ev.roc_auc(four_rows, g).first().roc_auc == pytest.approx(0.75)
    assert ev.average_precision(four_rows, g).first().average_precision == pytest.approx(5 / 6)
    assert ev.brier_score(four_rows, g).first().brier == pytest.approx(0.158125)
    cm = ev.confusion_matrix(four_rows, g, 0.75).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (2, 0, 1, 1)
    sweep = {r.threshold: r.cost for r in ev.cost_sweep(four_rows, g).collect()}
    assert sweep[0.75] == 400 and len(sweep) == 19
    best = ev.best_threshold(ev.cost_sweep(four_rows, g), g).first()
    assert (best.best_threshold, best.best_cost, best.saving) == (0.15, 8, 392)


def test_running_totals_split_over_many_buckets(spark):
    from pyspark.sql import functions as F

    from cardsentry.operators.ranking import exact_quantiles, running_totals

    df = spark.range(5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1009).cast("double").alias("v"), F.lit(1).alias("c")
    )
    counts = df.groupBy("g", "v").agg(F.sum("c").alias("c"))
    cum = running_totals(counts, ["g"], "v", ["c"], n_buckets=16).toPandas()
    for g, part in cum.groupby("g"):
        part = part.sort_values("v")
        assert list(part["cum_c"]) == list(part["c"].cumsum())
    q = exact_quantiles(df, "v", ["g"], [0.0, 0.25, 0.5, 0.9, 1.0]).toPandas()
    pdf = df.toPandas()
    for r in q.itertuples():
        assert r.value == pytest.approx(pdf[pdf.g == r.g].v.quantile(r.q, interpolation="linear"))


def test_single_class_model_gives_null_metrics(spark):
    rows = [("neg_only", 0, 0.2), ("neg_only", 0, 0.7), ("pos_only", 1, 0.9)]
    df = spark.createDataFrame(rows, "model_name string, label int, score double")
    got = {r.model_name: r for r in ev.ranking_metrics(df, ["model_name"]).collect()}
    assert got["neg_only"].roc_auc is None and got["neg_only"].average_precision is None
    assert got["pos_only"].roc_auc is None and got["pos_only"].average_precision == 1.0
    curve = ev.roc_curve(df, ["model_name"]).filter("model_name = 'neg_only' AND point > 0").collect()
    assert all(r.tpr is None for r in curve)
