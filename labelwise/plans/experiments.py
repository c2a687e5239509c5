"""Studies that fit logistic models several times over one table to settle a question."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.columns import FEATURES, LABEL
from labelwise.functions.hashing import SPLIT_SALT, uniform
from labelwise.operators import linear, metrics, models, sampling, validate

DAY_SECONDS = 86_400
#: Days from 1970-01-01 to the first Monday after it.
FIRST_MONDAY = 4


def _usable_sides(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    validate.select_features(df, features=features)
    return sampling.keyed_side(validate.usable_rows(df.select("event_id", LABEL, *features), features), salt=SPLIT_SALT)


def tune_logistic(df: DataFrame, strengths: Sequence[float] = (0.0001, 0.001, 0.01, 0.1, 1.0), folds: int = 5) -> DataFrame:
    """Choose the penalty by cross-validation on the training side; judge the chosen model once on the test side.

    Repeats of an event share a fold.  A row a strength: ``reg_param,
    mean_roc_auc, chosen, test_roc_auc``.  Folds that lack a class do not
    count; of equal means the stronger penalty is chosen.
    """
    sided = _usable_sides(df)
    fold = F.floor(uniform("fold") * folds).cast("int")
    train = models.with_vector(sided.where("side = 'train'")).withColumn("fold", fold)
    train = models.spread(train.drop("side")).cache()
    try:
        fitted = {
            number * folds + fold: linear.fit_penalised(train.where(F.col("fold") != fold), strength)
            for number, strength in enumerate(strengths)
            for fold in range(folds)
        }
        trials = train.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(len(strengths) - 1))))
        trials = trials.withColumn("trial", F.col("number") * folds + F.col("fold"))
        areas = metrics.evaluate_ranking(linear.score_by_key(trials, "trial", fitted), ["trial"], "score").collect()
        found: dict[int, list[float]] = {}
        for row in areas:
            if row["roc_auc"] is not None:
                found.setdefault(row["trial"] // folds, []).append(row["roc_auc"])
        means = {number: sum(x) / len(x) for number, x in found.items()}
        best = max(range(len(strengths)), key=lambda i: (means.get(i, -1.0), strengths[i]))
        model = linear.fit_penalised(train, strengths[best])
    finally:
        train.unpersist()
    test = sided.where("side = 'test'").withColumn("score", linear.log_odds(model))
    area = metrics.evaluate_ranking(test, [], "score").first()
    rows = [
        (float(r), means.get(i), i == best, area["roc_auc"] if area and i == best else None) for i, r in enumerate(strengths)
    ]
    return df.sparkSession.createDataFrame(rows, "reg_param double, mean_roc_auc double, chosen boolean, test_roc_auc double")


def compare_feature_groups(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Fit the baseline model on each named list of features and judge all on the same test rows.

    A row needs every feature of every list.  A missing column is named in the
    error.  A row a list: ``feature_group, n_features, accuracy, roc_auc``.
    """
    features = list(dict.fromkeys(f for group in groups.values() for f in group))
    sided = _usable_sides(df, features)
    train = sided.where("side = 'train'").cache()
    try:
        fitted = {name: linear.fit_unit_c(train, group) for name, group in groups.items()}
    finally:
        train.unpersist()
    test = sided.where("side = 'test'").withColumn("feature_group", F.explode(F.array(*map(F.lit, groups))))
    scored = linear.score_by_key(test, "feature_group", fitted, features)
    right = (F.col("prediction") == F.col(LABEL)).cast("double")
    accuracy = scored.groupBy("feature_group").agg(F.avg(right).alias("accuracy"))
    areas = metrics.evaluate_ranking(scored, ["feature_group"], "score").select("feature_group", "roc_auc")
    sizes = df.sparkSession.createDataFrame([(k, len(v)) for k, v in groups.items()], "feature_group string, n_features int")
    return sizes.join(accuracy, "feature_group", "left").join(areas, "feature_group", "left")


def _week(time: Column) -> Column:
    """Number of the week, from Monday 00:00 UTC, whatever the session's time zone."""
    return F.floor((F.floor(F.unix_seconds(time) / DAY_SECONDS) - FIRST_MONDAY) / 7).cast("int")


def retrain_weekly(df: DataFrame) -> DataFrame:
    """Replay weekly retraining: each week's model, and the first one, on the week's rows.

    A week's model learns from the rows recorded and arrived before the week
    began.  A row for each week with training and test rows: ``week, n_train,
    n_test, roc_auc, frozen_roc_auc``; an area without both classes is null.
    """
    times = _week(F.col("recorded_at")), _week(F.greatest("recorded_at", "arrived_at"))
    rows = validate.usable_rows(df).select(LABEL, *FEATURES, times[0].alias("week"), times[1].alias("known"))
    rows = models.spread(rows).cache()
    try:
        test, known = Counter(), Counter()
        for row in rows.groupBy("week", "known", LABEL).count().collect():
            test[row["week"]] += row["count"]
            known[row["known"], row[LABEL]] += row["count"]

        def train(week: int, label: float) -> int:
            return sum(n for (since, of), n in known.items() if since < week and of == label)

        sizes = {week: (train(week, 0.0), train(week, 1.0)) for week in sorted(test)}
        weeks = [week for week, counts in sizes.items() if sum(counts)]
        fitted = {week: linear.fit_unit_c(rows.where(F.col("known") < week)) for week in weeks if all(sizes[week])}
        frozen = {week: fitted[weeks[0]] for week in weeks} if weeks and weeks[0] in fitted else {}
        areas = []
        for chosen in (fitted, frozen):
            scored = linear.score_by_key(rows, "week", chosen)
            found = metrics.evaluate_ranking(scored, ["week"], "score").collect() if chosen else []
            areas.append({x["week"]: x["roc_auc"] for x in found})
    finally:
        rows.unpersist()
    monday = dt.date(1970, 1, 1 + FIRST_MONDAY)
    table = [(monday + dt.timedelta(weeks=w), sum(sizes[w]), test[w], areas[0].get(w), areas[1].get(w)) for w in weeks]
    return df.sparkSession.createDataFrame(
        table, "week date, n_train bigint, n_test bigint, roc_auc double, frozen_roc_auc double"
    )


def feature_importance(df: DataFrame, seed: int = 42) -> DataFrame:
    """How much ROC area the boosted trees lose when one feature's values are shuffled among the test rows.

    Test rows are put in one random order; for each feature a row then takes the
    value of the row some places further on, another distance for each feature.
    """
    sided = models.with_vector(_usable_sides(df))
    train, test = sampling.split_by_side(sided)
    train = models.spread(train.select(LABEL, "features")).cache()
    try:
        model = models.fit_gbt(train)
    finally:
        train.unpersist()
    bucket = F.pmod(F.xxhash64("event_id", *FEATURES, F.lit(seed)), F.lit(1 << 16))
    test = test.select(LABEL, *FEATURES, bucket.alias("bucket"), F.xxhash64(F.lit(seed), "event_id", *FEATURES).alias("order"))
    counts = test.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).orderBy("bucket").collect()
    total, starts = 0, []
    for row in counts:
        starts.append((row["bucket"], total))
        total += row["n"]
    starts = df.sparkSession.createDataFrame(starts, "bucket bigint, start bigint")
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("order", LABEL)) - 1
    test = test.withColumn("within", within).join(F.broadcast(starts), "bucket")
    test = test.withColumn("place", F.col("start") + F.col("within")).select("place", LABEL, *FEATURES).cache()
    try:
        # Each row hands each of its values to another row; feature 0 stands for no shuffling.
        shifts = [1 + (i + 1) * 7919 % max(1, total - 1) for i in range(len(FEATURES))]
        given = F.explode(
            F.array(
                F.struct(F.lit(0).alias("feature"), F.col("place").alias("to"), F.lit(0.0).alias("value")),
                *[
                    F.struct(F.lit(i + 1).alias("feature"), F.pmod(F.col("place") + shift, F.lit(max(1, total))).alias("to"), F.col(f).alias("value"))
                    for i, (f, shift) in enumerate(zip(FEATURES, shifts))
                ],
            )
        )
        given = test.select(given.alias("given")).select("given.feature", F.col("given.to").alias("place"), "given.value")
        mixed = given.join(test, "place").select(
            "feature", LABEL, *[F.when(F.col("feature") == i + 1, F.col("value")).otherwise(F.col(f)).alias(f) for i, f in enumerate(FEATURES)]
        )
        scored = models.score(model, models.with_vector(mixed))
        areas = {x["feature"]: x["roc_auc"] for x in metrics.evaluate_ranking(scored, ["feature"], "score").collect()}
    finally:
        test.unpersist()
    whole = areas.get(0)
    rows = [(f, whole, None if whole is None else whole - areas[i + 1]) for i, f in enumerate(FEATURES)]
    return df.sparkSession.createDataFrame(rows, "feature string, roc_auc double, importance double")
