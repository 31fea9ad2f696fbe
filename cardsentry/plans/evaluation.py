"""Evaluation jobs over held-out model scores (`holdout_scores`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import evaluation as ev
from cardsentry.session import new_work_dir, read_table

MODEL = ["model_name"]

# DuckDB: usable rows, counts per distinct score and the running tp / fp.
_THRESHOLDS_SQL = """
WITH s AS (
  SELECT model_name, label, score FROM holdout_scores
  WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
),
c AS (
  SELECT model_name, score AS threshold, CAST(sum(label) AS BIGINT) AS pos, CAST(sum(1 - label) AS BIGINT) AS neg
  FROM s GROUP BY 1, 2
),
t AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS point,
         sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N
  FROM c
  WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT model_name, count(*) AS rows, sum(label) AS P, sum(1 - label) AS N FROM s GROUP BY 1
)"""

ROC_CURVE_SQL = (
    _THRESHOLDS_SQL
    + """
SELECT model_name, CAST(0 AS BIGINT) AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM m
UNION ALL
SELECT model_name, point, threshold,
       CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM t
"""
)

ROC_AUC_SQL = (
    _THRESHOLDS_SQL
    + """
SELECT model_name,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM t GROUP BY 1
"""
)

PR_CURVE_SQL = (
    _THRESHOLDS_SQL
    + """
SELECT model_name, threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall,
       P / (P + N) AS no_skill
FROM t
"""
)

AVERAGE_PRECISION_SQL = (
    _THRESHOLDS_SQL
    + """
SELECT model_name, CASE WHEN max(P) > 0 THEN sum(pos / P * (tp / (tp + fp))) END AS average_precision
FROM t GROUP BY 1
"""
)

_CONFUSION_SQL = """
WITH s AS (
  SELECT model_name, label, score FROM holdout_scores
  WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
),
k AS (
  SELECT model_name,
         count(*) FILTER (WHERE score < {t} AND label = 0) AS tn, count(*) FILTER (WHERE score >= {t} AND label = 0) AS fp,
         count(*) FILTER (WHERE score < {t} AND label = 1) AS fn, count(*) FILTER (WHERE score >= {t} AND label = 1) AS tp
  FROM s GROUP BY 1
)"""

CONFUSION_MATRIX_SQL = (
    _CONFUSION_SQL.format(t=0.75)
    + """
SELECT model_name, tn, fp, fn, tp,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr
FROM k
"""
)

CLASSIFICATION_REPORT_SQL = (
    _CONFUSION_SQL.format(t=0.5)
    + """,
r AS (
  SELECT model_name,
    coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS p1, coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS r1,
    coalesce(CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END, 0) AS p0, coalesce(CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END, 0) AS r0,
    tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS total, tp + tn AS correct
  FROM k
),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0
  FROM r
)
SELECT model_name, '0' AS class_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, correct / total, total FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total,
                 (f1_0 * s0 + f1_1 * s1) / total, total FROM f
"""
)

CALIBRATION_CURVE_SQL = """
WITH s AS (
  SELECT model_name, label, score FROM holdout_scores
  WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
),
e AS (
  SELECT model_name, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM s GROUP BY 1
)
SELECT s.model_name, CAST(len(list_filter(e.edges, lambda x: x < s.score)) AS INTEGER) AS bin, count(*) AS rows,
       avg(s.score) AS mean_score, avg(s.label) AS fraud_rate
FROM s JOIN e USING (model_name) GROUP BY 1, 2
"""

BRIER_SCORE_SQL = """
SELECT model_name, count(*) AS rows, avg((score - label) * (score - label)) AS brier FROM holdout_scores
WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score) GROUP BY 1
"""

_SWEEP_SQL = """
WITH s AS (
  SELECT model_name, label, score FROM holdout_scores
  WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
),
g AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
sw AS (
  SELECT s.model_name, g.threshold,
         count(*) FILTER (WHERE s.label = 1 AND s.score < g.threshold) AS fn,
         count(*) FILTER (WHERE s.label = 0 AND s.score >= g.threshold) AS fp
  FROM s CROSS JOIN g GROUP BY 1, 2
),
sweep AS (SELECT model_name, threshold, fn, fp, 400 * fn + 8 * fp AS cost FROM sw)"""

COST_SWEEP_SQL = _SWEEP_SQL + "\nSELECT * FROM sweep\n"

BEST_THRESHOLD_SQL = (
    _SWEEP_SQL
    + """,
b AS (SELECT model_name, arg_min(threshold, (cost, threshold)) AS best_threshold, min(cost) AS best_cost,
             max(cost) FILTER (WHERE threshold = 0.75) AS current_cost FROM sweep GROUP BY 1)
SELECT model_name, best_threshold, best_cost, 0.75 AS current_threshold, current_cost,
       current_cost - best_cost AS saving FROM b
"""
)

COMPARE_MODELS_SQL = (
    _THRESHOLDS_SQL
    + """,
a AS (
  SELECT model_name,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
         CASE WHEN max(P) > 0 THEN sum(pos / P * (tp / (tp + fp))) END AS average_precision
  FROM t GROUP BY 1
)
SELECT m.model_name, m.rows, a.roc_auc, a.average_precision,
       CAST(row_number() OVER (ORDER BY a.average_precision DESC NULLS LAST, a.roc_auc DESC NULLS LAST,
                               m.model_name) AS INTEGER) AS rank
FROM m JOIN a USING (model_name)
"""
)

DECISION_MIX_SQL = """
SELECT model_name,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score >= 0.92 THEN 'BLOCK'
            WHEN score >= 0.75 THEN 'FLAG' ELSE 'ALLOW' END AS decision,
       count(*) AS rows, count(*) FILTER (WHERE label = 1) AS fraud
FROM holdout_scores GROUP BY 1, 2
"""

MODEL_EVALUATION_REPORT_SQL = (
    _THRESHOLDS_SQL
    + """,
a AS (
  SELECT model_name,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
         CASE WHEN max(P) > 0 THEN sum(pos / P * (tp / (tp + fp))) END AS average_precision
  FROM t GROUP BY 1
),
br AS (SELECT model_name, avg((score - label) * (score - label)) AS brier FROM s GROUP BY 1),
k AS (
  SELECT model_name, count(*) FILTER (WHERE score >= 0.75 AND label = 0) AS fp,
         count(*) FILTER (WHERE score < 0.75 AND label = 1) AS fn, count(*) FILTER (WHERE score >= 0.75 AND label = 1) AS tp
  FROM s GROUP BY 1
),
g AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
sweep AS (
  SELECT s.model_name, g.threshold,
         400 * count(*) FILTER (WHERE s.label = 1 AND s.score < g.threshold)
         + 8 * count(*) FILTER (WHERE s.label = 0 AND s.score >= g.threshold) AS cost
  FROM s CROSS JOIN g GROUP BY 1, 2
),
b AS (SELECT model_name, arg_min(threshold, (cost, threshold)) AS best_threshold, min(cost) AS best_cost,
             max(cost) FILTER (WHERE threshold = 0.75) AS cost_075 FROM sweep GROUP BY 1)
SELECT m.model_name, m.rows, a.roc_auc, a.average_precision, br.brier,
       CASE WHEN k.tp + k.fp > 0 THEN k.tp / (k.tp + k.fp) END AS precision_075,
       CASE WHEN k.tp + k.fn > 0 THEN k.tp / (k.tp + k.fn) END AS recall_075,
       b.cost_075, b.best_threshold, b.best_cost
FROM m JOIN a USING (model_name) JOIN br USING (model_name) JOIN k USING (model_name) JOIN b USING (model_name)
"""
)


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def run_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(holdout(spark, data_dir), MODEL)


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(holdout(spark, data_dir), MODEL)


def run_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(holdout(spark, data_dir), MODEL)


def run_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(holdout(spark, data_dir), MODEL)


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(holdout(spark, data_dir), MODEL, 0.75)


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(holdout(spark, data_dir), MODEL, 0.5)


def run_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.calibration_curve(holdout(spark, data_dir), MODEL, 10)


def run_brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.brier_score(holdout(spark, data_dir), MODEL)


def run_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.cost_sweep(holdout(spark, data_dir), MODEL)


def run_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_threshold(ev.cost_sweep(holdout(spark, data_dir), MODEL), MODEL, 0.75)


def run_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(holdout(spark, data_dir))


def run_decision_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decision_mix(holdout(spark, data_dir), MODEL)


def evaluation_report(scored: DataFrame, out_dir: str | None = None, group: list[str] = MODEL) -> DataFrame:
    """One report row per model; with `out_dir`, also writes the report and curve tables.

    The scored rows are written once to `out_dir/scored` so the report and
    the four curves read a materialised table instead of recomputing the input.
    """
    if out_dir:
        scored.select(*group, "label", "score").write.mode("overwrite").parquet(f"{out_dir}/scored")
        scored = scored.sparkSession.read.parquet(f"{out_dir}/scored")
    ranking = ev.ranking_metrics(scored, group)
    brier = ev.brier_score(scored, group).select(*group, "brier")
    conf = ev.confusion_matrix(scored, group, 0.75).select(
        *group, F.col("precision").alias("precision_075"), F.col("recall").alias("recall_075")
    )
    sweep = ev.cost_sweep(scored, group)
    best = ev.best_threshold(sweep, group, 0.75).select(
        *group, F.col("current_cost").alias("cost_075"), "best_threshold", "best_cost"
    )
    report = ranking.join(brier, group).join(conf, group).join(best, group).select(
        *group, "rows", "roc_auc", "average_precision", "brier", "precision_075", "recall_075",
        "cost_075", "best_threshold", "best_cost",
    )
    if not out_dir:
        return report
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    ev.roc_curve(scored, group).write.mode("overwrite").partitionBy(*group).parquet(f"{out_dir}/roc_curve")
    ev.pr_curve(scored, group).write.mode("overwrite").partitionBy(*group).parquet(f"{out_dir}/pr_curve")
    ev.calibration_curve(scored, group).write.mode("overwrite").partitionBy(*group).parquet(f"{out_dir}/calibration")
    sweep.write.mode("overwrite").partitionBy(*group).parquet(f"{out_dir}/cost_sweep")
    return scored.sparkSession.read.parquet(f"{out_dir}/report")


def run_model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation_report(holdout(spark, data_dir), new_work_dir(spark, "evaluation"))
