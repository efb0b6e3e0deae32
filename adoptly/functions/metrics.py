"""Evaluation metrics as grouped DataFrame aggregates.

Every metric takes optional group columns, so one job scores every fold,
mode or experiment at once. Rows are first reduced to counts per
(group, true, predicted) or (group, score, label); all later arithmetic runs
on those few aggregated rows. Ranking by score (AUC) is exact and skew-safe:
prefix sums are taken inside order-preserving score buckets and shifted by
per-bucket offsets, so no single window sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoptly.presets import SPEED_NAMES

SCORE_BUCKETS = 64


def _g(group: Sequence[str] | None) -> list[str]:
    return list(group or [])


def _grouped(df: DataFrame, group: Sequence[str] | None) -> tuple[list[str], DataFrame]:
    """Group columns to use; an ungrouped metric runs as one constant group."""
    if group:
        return list(group), df
    return ["_all"], df.withColumn("_all", F.lit(0))


def _ungroup(df: DataFrame, group: Sequence[str] | None) -> DataFrame:
    return df if group else df.drop("_all")


def confusion_counts(df: DataFrame, y: str, pred: str, group: Sequence[str] | None = None) -> DataFrame:
    """(group..., y, pred, n): observed cells only."""
    return df.groupBy(*_g(group), F.col(y).alias("y"), F.col(pred).alias("pred")).agg(
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, y: str, pred: str, classes: Sequence[int],
                     group: Sequence[str] | None = None) -> DataFrame:
    """(group..., y, pred, listings) over the full class grid, zeros included."""
    user_group = group
    g, df = _grouped(df, group)
    counts = confusion_counts(df, y, pred, g)
    cls = F.array(*[F.lit(int(c)) for c in classes])
    grid = counts.select(*g).distinct().select(*g, F.explode(cls).alias("y")).select(
        *g, "y", F.explode(cls).alias("pred"))
    out = (grid.join(counts, [*g, "y", "pred"], "left")
           .select(*g, F.col("y").cast("int"), F.col("pred").cast("int"),
                   F.coalesce("n", F.lit(0)).cast("long").alias("listings")))
    return _ungroup(out, user_group)


def class_stats(counts: DataFrame, group: Sequence[str] | None = None) -> DataFrame:
    """Per group and class seen in y or pred: tp, support, predicted, precision, recall, f1."""
    g = _g(group)
    as_true = counts.select(*g, F.col("y").alias("cls"), F.col("n").alias("support"),
                            F.when(F.col("y") == F.col("pred"), F.col("n")).otherwise(0).alias("tp"),
                            F.lit(0).cast("long").alias("predicted"))
    as_pred = counts.select(*g, F.col("pred").alias("cls"), F.lit(0).cast("long").alias("support"),
                            F.lit(0).cast("long").alias("tp"), F.col("n").alias("predicted"))
    s = as_true.unionByName(as_pred).groupBy(*g, "cls").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"))
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    s = s.withColumn("precision", p).withColumn("recall", r)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return s.withColumn("f1", f1)


def accuracy_f1(df: DataFrame, y: str, pred: str, group: Sequence[str] | None = None) -> DataFrame:
    """(group..., accuracy, f1_macro, f1_weighted); undefined precision or recall counts 0."""
    g = _g(group)
    counts = confusion_counts(df, y, pred, g)
    stats = class_stats(counts, g)
    per_group = stats.groupBy(*g).agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"), F.avg("f1").alias("f1_macro"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf1"))
    return per_group.select(
        *g, (F.col("_tp") / F.col("_n")).alias("accuracy"), "f1_macro",
        (F.col("_wf1") / F.col("_n")).alias("f1_weighted"))


def classification_report(df: DataFrame, y: str, pred: str, names: dict[int, str] = SPEED_NAMES) -> DataFrame:
    """Per-class precision, recall, f1 and support, then accuracy, macro and weighted rows."""
    stats = class_stats(confusion_counts(df, y, pred))
    items = []
    for k, v in sorted(names.items()):
        items += [F.lit(k), F.lit(v)]
    name = F.coalesce(F.try_element_at(F.create_map(*items), F.col("cls")), F.col("cls").cast("string"))
    rows = stats.select(name.alias("row_name"), "precision", "recall", "f1",
                        F.col("support").cast("long").alias("support"))
    tot = stats.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"),
                    F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                    F.sum(F.col("precision") * F.col("support")).alias("wp"),
                    F.sum(F.col("recall") * F.col("support")).alias("wr"),
                    F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("n")
    acc = tot.select(F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), (F.col("tp") / n).alias("f1"),
                     n.cast("long").alias("support"))
    macro = tot.select(F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), n.cast("long").alias("support"))
    weighted = tot.select(F.lit("weighted avg").alias("row_name"), (F.col("wp") / n).alias("precision"),
                          (F.col("wr") / n).alias("recall"), (F.col("wf") / n).alias("f1"),
                          n.cast("long").alias("support"))
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)


def quadratic_weighted_kappa(df: DataFrame, y: str, pred: str, group: Sequence[str] | None = None) -> DataFrame:
    """(group..., qwk) with classes ranked 0..K-1 among the values seen in y or pred.

    sum(w E) uses the closed form sum r_i i^2 + sum c_j j^2 - 2 (sum i r_i)(sum j c_j) / n,
    so the K x K expected matrix is never built.
    """
    user_group = group
    g, df = _grouped(df, group)
    counts = confusion_counts(df, y, pred, g)
    seen = counts.select(*g, F.col("y").alias("cls")).unionByName(
        counts.select(*g, F.col("pred").alias("cls"))).distinct()
    ranks = seen.withColumn("rank", F.dense_rank().over(Window.partitionBy(*g).orderBy("cls")) - 1)
    ry = ranks.withColumnRenamed("cls", "y").withColumnRenamed("rank", "i")
    rp = ranks.withColumnRenamed("cls", "pred").withColumnRenamed("rank", "j")
    cells = counts.join(ry, [*g, "y"]).join(rp, [*g, "pred"])
    i, j, n = F.col("i").cast("double"), F.col("j").cast("double"), F.col("n").cast("double")
    agg = cells.groupBy(*g).agg(
        F.sum(n).alias("_n"), F.sum((i - j) * (i - j) * n).alias("_wo"),
        F.sum(i * i * n).alias("_ri2"), F.sum(j * j * n).alias("_cj2"),
        F.sum(i * n).alias("_ri"), F.sum(j * n).alias("_cj"))
    we = F.col("_ri2") + F.col("_cj2") - 2 * F.col("_ri") * F.col("_cj") / F.col("_n")
    return _ungroup(agg.select(*g, F.when(we != 0, 1 - F.col("_wo") / we).alias("qwk")), user_group)


def bucketed_prefix_sum(df: DataFrame, group: list[str], order: str, value: str,
                        bucket: Column) -> DataFrame:
    """Adds ``_before``: the sum of ``value`` over rows of the group strictly
    earlier in ``order``. ``bucket`` must not decrease with ``order``; each
    bucket is summed on its own and shifted by the totals of earlier buckets.
    """
    df = df.withColumn("_bucket", bucket)
    within = F.sum(value).over(Window.partitionBy(*group, "_bucket").orderBy(order)
                               .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_in", F.coalesce(within, F.lit(0)))
    totals = df.groupBy(*group, "_bucket").agg(F.sum(value).alias("_bt"))
    w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(w), F.lit(0))).drop("_bt")
    return (df.join(offsets, [*group, "_bucket"]).withColumn("_before", F.col("_off") + F.col("_in"))
            .drop("_bucket", "_in", "_off"))


def roc_auc(df: DataFrame, label: str, score: str, group: Sequence[str] | None = None) -> DataFrame:
    """(group..., positives, negatives, auc): exact binary AUC, ties counting half.

    Counts per distinct score are ranked within approximate-quantile buckets
    of the score; the quantiles only shape the buckets, the result is exact.
    """
    user_group = group
    g, df = _grouped(df, group)
    counts = df.groupBy(*g, F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    probs = [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)]
    cuts = counts.groupBy(*g).agg(F.percentile_approx("s", probs, 1000).alias("_cuts"))
    ranked = bucketed_prefix_sum(counts.join(cuts, g), g, "s", "neg",
                                 F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("s"))))
    part = ranked.select(*g, "pos", "neg",
                         (F.col("pos") * (F.col("_before") + 0.5 * F.col("neg"))).alias("_w"))
    agg = part.groupBy(*g).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                               F.sum("_w").alias("_w"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_w") / (F.col("positives") * F.col("negatives")))
    out = agg.select(*g, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))
    return _ungroup(out, user_group)


def thresholds_passed(score: Column, lo: int = 5, hi: int = 95) -> Column:
    """Number of thresholds i/100 (lo <= i <= hi) with i/100 <= score, exact in doubles."""
    base = F.floor(score * 100).cast("int")
    up = F.when((base + 1) / 100.0 <= score, base + 1).otherwise(base)
    idx = F.when(up / 100.0 > score, up - 1).otherwise(up)
    return F.greatest(F.lit(0), F.least(F.lit(hi), idx) - (lo - 1))


def binary_metrics(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Accuracy, macro and weighted F1 of a binary confusion over the classes seen."""
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    f1_1 = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    f1_0 = F.coalesce(F.try_divide(2 * tn, 2 * tn + fn + fp), F.lit(0.0))
    seen_1 = ((tp + fn) > 0) | ((tp + fp) > 0)
    seen_0 = ((tn + fp) > 0) | ((tn + fn) > 0)
    k = seen_1.cast("double") + seen_0.cast("double")
    macro = F.try_divide(F.when(seen_1, f1_1).otherwise(0.0) + F.when(seen_0, f1_0).otherwise(0.0), k)
    weighted = (f1_1 * (tp + fn) + f1_0 * (tn + fp)) / n
    return {"accuracy": (tp + tn) / n, "f1_macro": macro, "f1_weighted": weighted}


def threshold_curve(df: DataFrame, label: str, score: str, group: Sequence[str] | None = None) -> DataFrame:
    """(group..., threshold, accuracy, f1_macro, f1_weighted) for t = 0.05..0.95 with s >= t.

    Rows are reduced to counts per (group, thresholds passed, label): at most
    92 x 2 rows per group, each exploded to the thresholds it passes.
    """
    g = _g(group)
    k = thresholds_passed(F.col(score).cast("double"))
    hist = df.groupBy(*g, k.alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    totals = hist.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(*g, "P", "N", F.explode(F.sequence(F.lit(5), F.lit(95))).alias("i"))
    passed = (hist.where(F.col("k") > 0)
              .select(*g, "pos", "neg", F.explode(F.sequence(F.lit(5), F.col("k") + 4)).alias("i"))
              .groupBy(*g, "i").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp")))
    cur = grid.join(passed, [*g, "i"], "left").fillna(0, ["tp", "fp"])
    m = binary_metrics(F.col("tp"), F.col("fp"), F.col("P") - F.col("tp"), F.col("N") - F.col("fp"))
    return cur.select(*g, (F.col("i") / 100.0).alias("threshold"),
                      *[v.alias(name) for name, v in m.items()])


def threshold_search(df: DataFrame, label: str, score: str, group: Sequence[str] | None = None) -> DataFrame:
    """(group..., best_threshold, accuracy, f1_macro, f1_weighted, auc).

    The lowest threshold with the highest macro F1 wins; when every score is
    0 no threshold predicts a positive, and 0.5 is reported instead.
    """
    user_group = group
    g, df = _grouped(df, group)
    curve = threshold_curve(df, label, score, g)
    w = Window.partitionBy(*g).orderBy(F.desc("f1_macro"), "threshold")
    best = curve.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    cols = ("accuracy", "f1_macro", "f1_weighted")
    half = curve.where(F.col("threshold") == 0.5).select(*g, *[F.col(c).alias(f"_h_{c}") for c in cols])
    top = df.groupBy(*g).agg(F.max(F.col(score).cast("double")).alias("_smax"))
    all_zero = F.col("_smax") == 0
    out = best.join(half, g).join(top, g).select(
        *g, F.when(all_zero, 0.5).otherwise(F.col("threshold")).alias("best_threshold"),
        *[F.when(all_zero, F.col(f"_h_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    auc = roc_auc(df, label, score, g).select(*g, "auc")
    return _ungroup(out.join(auc, g), user_group)


def default_threshold_metrics(df: DataFrame, label: str, score: str, cut: float = 0.5,
                              group: Sequence[str] | None = None) -> DataFrame:
    """(group..., accuracy, f1_macro, f1_weighted) predicting 1 when score > cut."""
    g = _g(group)
    pred = (F.col(score) > cut).cast("int")
    c = df.groupBy(*g).agg(
        F.count_if((pred == 1) & (F.col(label) == 1)).alias("tp"),
        F.count_if((pred == 1) & (F.col(label) == 0)).alias("fp"),
        F.count_if((pred == 0) & (F.col(label) == 1)).alias("fn"),
        F.count_if((pred == 0) & (F.col(label) == 0)).alias("tn"))
    m = binary_metrics(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select(*g, *[v.alias(k) for k, v in m.items()])


def cv_summary(fold_scores: DataFrame, score: str = "score") -> DataFrame:
    """(folds, mean_score, std_score): mean and population std of fold scores."""
    return fold_scores.agg(F.count(F.col(score)).cast("int").alias("folds"),
                           F.avg(score).alias("mean_score"), F.stddev_pop(score).alias("std_score"))


def decide_binary(p: Column, cut: float = 0.5) -> Column:
    """1 when p is strictly above the cut."""
    return (p > cut).cast("int")


def decide_multiclass(probs: Column) -> Column:
    """Index of the largest probability, the lowest index on a tie."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def select_best(scores: DataFrame, key: str, score: str) -> DataFrame:
    """The row with the highest score; the smallest key wins a tie."""
    return scores.orderBy(F.desc_nulls_last(score), F.asc(key)).limit(1)


def auc_band(auc: Column) -> Column:
    return F.when(auc > 0.7, "strong").when(auc > 0.6, "moderate").otherwise("weak")


def experiment_summary(df: DataFrame, label: str, score: str, mode: str = "mode") -> DataFrame:
    """Per binary mode: samples, balance, AUC, metrics at 0.5 and at the best threshold, AUC band."""
    counts = df.groupBy(mode).agg(F.count(F.lit(1)).alias("samples"),
                                  F.count_if(F.col(label) == 1).alias("positives"))
    default = default_threshold_metrics(df, label, score, 0.5, [mode]).select(
        mode, F.col("accuracy").alias("accuracy_default"), F.col("f1_macro").alias("f1_macro_default"))
    best = threshold_search(df, label, score, [mode]).select(
        mode, "auc", "best_threshold", F.col("accuracy").alias("accuracy_best"),
        F.col("f1_macro").alias("f1_macro_best"))
    out = counts.join(default, mode).join(best, mode)
    return out.select(mode, F.col("samples").cast("long"), F.col("positives").cast("long"),
                      (F.col("positives") / F.col("samples")).alias("balance"), "auc",
                      "accuracy_default", "f1_macro_default", "best_threshold", "accuracy_best",
                      "f1_macro_best", auc_band(F.col("auc")).alias("band"))


def class_distance_auc(df: DataFrame, label: str, score: str, mode: str,
                       classes: dict[str, tuple[int, ...]]) -> DataFrame:
    """AUC of each binary mode against the gap between its two original classes."""
    spark = df.sparkSession
    gaps = spark.createDataFrame([(m, int(min(c)), int(max(c))) for m, c in classes.items()],
                                 f"{mode} string, low_class int, high_class int")
    auc = roc_auc(df, label, score, [mode]).select(mode, "auc")
    return (F.broadcast(gaps).join(auc, mode)
            .select(mode, "low_class", "high_class",
                    (F.col("high_class") - F.col("low_class")).cast("int").alias("gap"), "auc"))
