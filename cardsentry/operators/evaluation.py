"""Model evaluation over scored rows `(group..., label, score)`.

Everything starts from counts per distinct score, so tied scores move
together and the work is one scan plus small tables.  Running sums use
`ranking.running_totals`, which splits each model's scores across buckets
instead of sorting a whole model in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.scalar import decide
from cardsentry.operators.ranking import exact_quantiles, running_totals
from cardsentry.schema import FLAG_THRESHOLD
from cardsentry.session import materialize

FN_COST = 400
FP_COST = 8


def usable_scores(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows with a 0/1 label and a numeric score (NULL and NaN scores left out)."""
    return scored.filter(
        F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score)
    )


def _score_counts(scored: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    s = usable_scores(scored, label, score)
    return s.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(1 - F.col(label)).cast("long").alias("neg"),
        F.lit(1).cast("long").alias("one"),
    )


def _class_totals(scored: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    s = usable_scores(scored, label, score)
    return s.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label)).cast("long").alias("P"),
        F.sum(1 - F.col(label)).cast("long").alias("N"),
    )


def threshold_table(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group and distinct score s: pos, neg, tp and fp at `score >= s`, P and N."""
    # Counts per distinct score, computed once for every branch that reads them.
    counts = materialize(_score_counts(scored, group, label, score))
    cum = running_totals(counts, group, "threshold", ["pos", "neg", "one"], descending=True)
    totals = counts.groupBy(*group).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"), F.sum("pos").alias("P"), F.sum("neg").alias("N")
    )
    return (
        cum.select(*group, "threshold", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                   F.col("cum_one").alias("point"))
        .join(totals, group)
    )


def roc_curve(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """FPR and TPR at each distinct threshold, after a first (0, 0) point."""
    t = threshold_table(scored, group, label, score)
    pts = t.select(
        *group,
        F.col("point").cast("long").alias("point"),
        "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    first = _class_totals(scored, group, label, score).select(
        *group,
        F.lit(0).cast("long").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return first.unionByName(pts)


def ranking_metrics(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Rows, ROC-AUC and average precision per group from one threshold table.

    ROC-AUC is the trapezoid area, equal to the share of positive-negative
    pairs ranked correctly with ties counting one half; NULL without both
    classes.  Average precision sums (recall step) x precision; NULL without
    positives.
    """
    t = threshold_table(scored, group, label, score)
    area = F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0))
    step = F.sum(F.try_divide(F.col("pos"), F.col("P")) * F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")))
    m = t.groupBy(*group).agg(
        area.alias("_a"), step.alias("_ap"), F.first("P").alias("P"), F.first("N").alias("N"),
        F.first("rows").alias("rows"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P") * F.col("N")))
    ap = F.when(F.col("P") > 0, F.col("_ap"))
    return m.select(*group, "rows", auc.alias("roc_auc"), ap.alias("average_precision"))


def roc_auc(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve (ties count one half); NULL without both classes."""
    return ranking_metrics(scored, group, label, score).select(*group, "roc_auc")


def pr_curve(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    t = threshold_table(scored, group, label, score)
    return t.select(
        *group,
        "threshold",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
        F.try_divide(F.col("P").cast("double"), F.col("P") + F.col("N")).alias("no_skill"),
    )


def average_precision(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Sum over thresholds of (recall step) x precision; NULL without positives."""
    return ranking_metrics(scored, group, label, score).select(*group, "average_precision")


def confusion_counts(
    scored: DataFrame, group: list[str], threshold: float, label: str = "label", score: str = "score"
) -> DataFrame:
    s = usable_scores(scored, label, score)
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return s.groupBy(*group).agg(
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )


def confusion_matrix(
    scored: DataFrame, group: list[str], threshold: float = FLAG_THRESHOLD, label: str = "label", score: str = "score"
) -> DataFrame:
    c = confusion_counts(scored, group, threshold, label, score)

    def d(a, b):
        return F.try_divide(F.col(a).cast("double"), b)

    return c.select(
        *group, "tn", "fp", "fn", "tp",
        d("tp", F.col("tp") + F.col("fp")).alias("precision"),
        d("tp", F.col("tp") + F.col("fn")).alias("recall"),
        d("fp", F.col("fp") + F.col("tn")).alias("fpr"),
    )


def _ratio0(a, b):
    """a / b, or 0 when b is 0 (an undefined ratio reported as 0)."""
    return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))


def classification_report(
    scored: DataFrame, group: list[str], threshold: float = 0.5, label: str = "label", score: str = "score"
) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion_counts(scored, group, threshold, label, score)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    c = c.select(
        *group,
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"), (tn + fp + fn + tp).alias("total"),
        (tp + tn).alias("correct"),
    )

    def f(p, r):
        return _ratio0(2 * F.col(p) * F.col(r), F.col(p) + F.col(r))

    def wavg(a, b):
        return (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / F.col("total")

    c = c.withColumn("f1_1", f("p1", "r1")).withColumn("f1_0", f("p0", "r0"))
    def entry(name, p, r, f1, support):
        return F.struct(
            F.lit(name).alias("class_label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        entry("accuracy", none, none, _ratio0(F.col("correct"), F.col("total")), F.col("total")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
              (F.col("f1_0") + F.col("f1_1")) / 2, F.col("total")),
        entry("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f1_0", "f1_1"), F.col("total")),
    )
    return c.select(*group, F.explode(rows).alias("_r")).select(
        *group,
        F.col("_r.class_label").alias("class_label"),
        F.col("_r.precision").alias("precision"),
        F.col("_r.recall").alias("recall"),
        F.col("_r.f1").alias("f1"),
        F.col("_r.support").cast("long").alias("support"),
    )


def calibration_curve(
    scored: DataFrame, group: list[str], bins: int = 10, label: str = "label", score: str = "score"
) -> DataFrame:
    """Mean score and fraud rate per quantile bin; a score on an edge goes to the lower bin."""
    s = usable_scores(scored, label, score)
    qs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(s, score, group, qs).groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("q", "value"))).alias("_e")
    )
    inner = F.transform("_e", lambda e: e["value"])
    binned = s.join(edges, group).withColumn(
        "bin", F.size(F.filter(inner, lambda e: e < F.col(score))).cast("int")
    )
    return binned.groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"),
    )


def brier_score(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    s = usable_scores(scored, label, score)
    return s.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
    )


def threshold_grid(steps: int = 20) -> list[float]:
    """Thresholds k / steps for k = 1 .. steps - 1, exactly."""
    return [k / steps for k in range(1, steps)]


def cost_sweep(
    scored: DataFrame,
    group: list[str],
    fn_cost: int = FN_COST,
    fp_cost: int = FP_COST,
    thresholds: list[float] | None = None,
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Cost fn_cost * FN + fp_cost * FP at each threshold, from one scan.

    Each row is placed by how many thresholds it reaches (score >= t), counted
    per label into a table of at most 20 rows per group, and accumulated there.
    """
    grid = thresholds or threshold_grid()
    s = usable_scores(scored, label, score)
    arr = F.array(*[F.lit(t) for t in grid])
    reached = F.size(F.filter(arr, lambda t: t <= F.col(score)))
    counts = s.groupBy(*group, reached.alias("reached")).agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    )
    th = counts.select(*group).distinct().select(
        *group, F.posexplode(arr).alias("k", "threshold")
    )
    # A row with `reached = r` scores >= grid[k] exactly when k < r.
    joined = th.join(counts, group)
    sweep = joined.groupBy(*group, "k", "threshold").agg(
        F.sum(F.when(F.col("reached") <= F.col("k"), F.col("p")).otherwise(0)).alias("fn"),
        F.sum(F.when(F.col("reached") > F.col("k"), F.col("n")).otherwise(0)).alias("fp"),
    )
    return sweep.select(
        *group,
        "threshold",
        F.col("fn").cast("long").alias("fn"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("fn") * fn_cost + F.col("fp") * fp_cost).cast("long").alias("cost"),
    )


def best_threshold(sweep: DataFrame, group: list[str], current: float = FLAG_THRESHOLD) -> DataFrame:
    """The cheapest threshold (lowest on ties) next to the threshold in use."""
    best = F.min_by(F.struct("threshold", "cost"), F.struct("cost", "threshold"))
    cur = F.max(F.when(F.col("threshold") == F.lit(current), F.col("cost")))
    return sweep.groupBy(*group).agg(best.alias("_b"), cur.alias("current_cost")).select(
        *group,
        F.col("_b.threshold").alias("best_threshold"),
        F.col("_b.cost").alias("best_cost"),
        F.lit(current).alias("current_threshold"),
        "current_cost",
        (F.col("current_cost") - F.col("_b.cost")).alias("saving"),
    )


def compare_models(scored: DataFrame, model_col: str = "model_name", label: str = "label", score: str = "score") -> DataFrame:
    """Rows, ROC-AUC and average precision per model, ranked (1 is best)."""
    metrics = ranking_metrics(scored, [model_col], label, score)
    # One row per model: a global window over this small table is cheap.
    w = Window.orderBy(
        F.col("average_precision").desc_nulls_last(), F.col("roc_auc").desc_nulls_last(), F.col(model_col).asc()
    )
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def decision_mix(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Rows and fraud per group and decision; a NULL or NaN score has a NULL decision."""
    return scored.groupBy(*group, decide(score).alias("decision")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("fraud")
    )
