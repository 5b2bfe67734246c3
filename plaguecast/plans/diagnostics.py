"""Training-period diagnostics: missingness, class balance, categorical cardinality,
numeric distributions and rank correlations.

Per-column statistics are computed by one wide aggregate over the rows (partial
aggregation on every task, one small shuffle) and then turned into one row per column;
no loop launches a job per column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast.functions.columns import finite_or_null, safe_ratio
from plaguecast.operators.running_totals import running_totals
from plaguecast.plans.training_data import (FeatureRoles, category_text, period_text,
                                            resolve_roles, train_rows)
from plaguecast.recipe import RunSettings

PERCENTILES = (("p01", 0.01), ("p05", 0.05), ("p50", 0.50), ("p95", 0.95), ("p99", 0.99))


def _unpivot_row(row_df: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row wide result with columns ``<name>__<field>`` into one row per name."""
    return row_df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"),
                 *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names])).alias("r")
    ).select("r.*")


def feature_missingness(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """Missing values of every feature among train rows (NaN missing, infinity not)."""
    roles = resolve_roles(ds.schema, settings)
    train = train_rows(ds, settings)
    feats = list(roles.features)
    types = {f.name: f.dataType for f in ds.schema.fields}

    def missing(c):
        col = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    wide = train.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(missing(c)).alias(f"{c}__missing_count") for c in feats])
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__missing_count").alias("missing_count"),
                 F.lit(types[c].simpleString()).alias("dtype")) for c in feats])).alias("r"))
    return long.select(
        "r.feature", F.col("r.missing_count").cast("bigint").alias("missing_count"),
        safe_ratio(F.col("r.missing_count"), F.col("_rows")).alias("missing_rate"),
        "r.dtype").orderBy(F.col("missing_rate").desc_nulls_last(), "feature")


def class_balance(ds: DataFrame, settings: RunSettings) -> DataFrame:
    train = train_rows(ds, settings)
    y = F.col(settings.target_column)
    return (train.groupBy(period_text(settings).alias("period"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("positives"))
            .withColumn("positive_rate", safe_ratio(F.col("positives"), F.col("rows"))))


def categorical_cardinality(ds: DataFrame, settings: RunSettings,
                            rare_share: float = 0.01) -> DataFrame:
    """Levels (missing is a level), levels under ``rare_share`` of train rows, and the share
    of the commonest level, per categorical feature."""
    roles = resolve_roles(ds.schema, settings)
    train = train_rows(ds, settings)
    cats = list(roles.categorical)
    counts = (train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), category_text(c).alias("level")) for c in cats]))
        .alias("l")).groupBy("l.feature", "l.level").count())
    # Each feature covers every train row once, so its level counts sum to the row count.
    with_n = counts.withColumn("_n", F.sum("count").over(Window.partitionBy("feature")))
    per = with_n.groupBy("feature").agg(
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("count") / F.col("_n") < F.lit(rare_share)).alias("_rare"),
        safe_ratio(F.max("count"), F.first("_n")).alias("most_common_rate"))
    names = ds.sparkSession.createDataFrame([(c,) for c in cats], "feature string")
    return names.join(per, "feature", "left").select(
        "feature", F.coalesce(F.col("categories"), F.lit(0)).cast("bigint").alias("categories"),
        F.coalesce(F.col("_rare"), F.lit(0)).cast("bigint").alias("rare_categories_below_1pct"),
        "most_common_rate")


def _numeric_features(ds: DataFrame, roles: FeatureRoles) -> list[str]:
    types = {f.name: f.dataType for f in ds.schema.fields}
    return [c for c in roles.numeric if not isinstance(types[c], T.BooleanType)]


def numeric_distributions(ds: DataFrame, settings: RunSettings, approximate: bool = False,
                          accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, extremes and five percentiles of each numeric feature over
    its finite train values.

    Exact percentiles interpolate linearly between sorted values (as numpy does) and come
    from running totals over the distinct values, so no task holds a whole feature.  The
    approximate form returns data values within 1/accuracy of the requested rank.
    """
    roles = resolve_roles(ds.schema, settings)
    feats = _numeric_features(ds, roles)
    train = train_rows(ds, settings).select(*[finite_or_null(c).alias(c) for c in feats])
    qs = [q for _, q in PERCENTILES]
    aggs = []
    for c in feats:
        col = F.col(c)
        pct = F.percentile_approx(col, qs, accuracy) if approximate else F.lit(None)
        aggs += [F.count(col).alias(f"{c}__count"), F.avg(col).alias(f"{c}__mean"),
                 F.stddev_samp(col).alias(f"{c}__std"), F.min(col).alias(f"{c}__min"),
                 F.max(col).alias(f"{c}__max"), pct.alias(f"{c}__pct")]
    long = _unpivot_row(train.agg(*aggs), feats, ["count", "mean", "std", "min", "max", "pct"])
    if not approximate:
        long = long.drop("pct").join(_exact_percentiles(train, feats, qs), "feature", "left")
    return long.select(
        "feature", F.col("count").cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        F.col("min").cast("double").alias("min"),
        *[F.when(F.col("count") > 0, F.col("pct")[i].cast("double")).alias(name)
          for i, (name, _) in enumerate(PERCENTILES)],
        F.col("max").cast("double").alias("max"))


def _exact_percentiles(train: DataFrame, feats: list[str], qs: list[float]) -> DataFrame:
    """Per feature with values, the array ``pct`` of its percentiles ``qs``."""
    counts = (train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in feats])).alias("v"))
        .where("v.value IS NOT NULL").groupBy("v.feature", "v.value")
        .agg(F.count(F.lit(1)).alias("n")))
    placed = running_totals(counts, ["feature"], "value", ["n"])

    def at(position):
        here = (F.col("n_before") <= position) & (position < F.col("n_before") + F.col("n"))
        return F.max(F.when(here, F.col("value")))

    places = [F.lit(q) * (F.col("n_total") - 1) for q in qs]
    found = placed.groupBy("feature", "n_total").agg(
        *[at(F.floor(p)).alias(f"_low{i}") for i, p in enumerate(places)],
        *[at(F.ceil(p)).alias(f"_high{i}") for i, p in enumerate(places)])
    return found.select("feature", F.array(*[
        F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (p - F.floor(p))
        for i, p in enumerate(places)]).alias("pct"))


def _null_pattern_classes(train: DataFrame, feats: list[str], id_col: str) -> list[list[str]]:
    """Group features whose missing rows are the same set (one aggregate over the rows)."""
    h = F.xxhash64(F.col(id_col)).cast("decimal(38,0)")
    sig = train.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__n") for c in feats],
                    *[F.coalesce(F.sum(F.when(F.col(c).isNull(), h)), F.lit(0))
                      .alias(f"{c}__h") for c in feats]).first()
    classes: dict[tuple, list[str]] = {}
    for c in feats:
        classes.setdefault((sig[f"{c}__n"], str(sig[f"{c}__h"])), []).append(c)
    return list(classes.values())


def _shared_row_sets(train: DataFrame, classes: list[list[str]]) -> dict[tuple[int, int], int]:
    """Number the different sets of rows on which two null-pattern classes are both present.

    Patterns are often nested (a lot without any history lacks every history feature), so
    that many pairs of classes cover the same rows.  They are told apart by the distinct
    patterns of the rows, in one small aggregate.
    """
    pairs = [(i, j) for i in range(len(classes)) for j in range(i, len(classes))]
    present = F.array(*[F.col(members[0]).isNotNull() for members in classes])
    patterns = train.select(present.alias("p")).distinct().select(
        "p", F.xxhash64("p").cast("decimal(38,0)").alias("h"))
    covered = patterns.agg(*[F.sum(F.when(F.col("p")[i] & F.col("p")[j], F.col("h"))) for i, j in pairs]).first()
    numbers: dict[object, int] = {}
    return {pair: numbers.setdefault(total, len(numbers)) for pair, total in zip(pairs, covered)}


def spearman_matrix(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """Spearman correlation of every ordered pair of numeric features over the train rows
    where both are present (average ranks for ties, Pearson of the ranks).

    Pairwise-complete ranking would need one ranking per pair.  Features whose missing
    rows coincide form a null-pattern class, and pairs of classes that cover the same rows
    share one ranking: a row is copied once per different set of rows it belongs to.  Ranks
    come from distinct value counts, and one grouped aggregate yields every pair's rank
    sums.  Only those sums — bounded by the number of feature pairs — reach the driver.
    """
    roles = resolve_roles(ds.schema, settings)
    feats = _numeric_features(ds, roles)
    idc = settings.id_column
    train = train_rows(ds, settings).select(idc, *[finite_or_null(c).alias(c) for c in feats])
    classes = _null_pattern_classes(train, feats, idc)
    cls_of = {c: k for k, members in enumerate(classes) for c in members}
    set_of = _shared_row_sets(train, classes)
    first_pair = {number: pair for pair, number in reversed(set_of.items())}
    members_of = [sorted({k for pair, n in set_of.items() if n == number for k in pair}) for number in sorted(first_pair)]
    complete = [F.col(members[0]).isNotNull() for members in classes]
    copies = train.select(idc, *feats, F.explode(F.array_compact(F.array(*[
        F.when(complete[i] & complete[j], F.lit(number)) for number, (i, j) in first_pair.items()])))
        .alias("_set"))
    ranked_classes = F.element_at(F.array(*[F.array(*map(F.lit, ks)) for ks in members_of]), F.col("_set") + 1)
    long = (copies.select(idc, "_set", ranked_classes.alias("_classes"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(cls_of[c]).alias("cls"),
                 F.col(c).alias("value")) for c in feats])).alias("v"))
        .where(F.array_contains("_classes", F.col("v.cls")))
        .select(idc, "_set", "v.feature", "v.value"))
    counts = long.groupBy("_set", "feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    # Distinct values per (set, feature); the running count gives each value's average rank.
    ranks = running_totals(counts, ["_set", "feature"], "value", ["_c"]).select(
        "_set", "feature", "value", (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias("_rank"))
    ranked = long.join(ranks, ["_set", "feature", "value"])
    wide = ranked.groupBy("_set", idc).pivot("feature", feats).agg(F.first("_rank"))
    levels = (ranks.groupBy("_set").pivot("feature", feats).agg(F.count("value")))
    stats = _rank_sums(wide, feats)
    lev = {r["_set"]: r.asDict() for r in levels.collect()}
    rows = []
    for a in feats:
        for b in feats:
            number = set_of[tuple(sorted((cls_of[a], cls_of[b])))]
            rows.append((a, b, _rank_corr(stats.get(number), lev.get(number), a, b)))
    return ds.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, "
                                                 "spearman double")


def _rank_sums(wide: DataFrame, feats: list[str]) -> dict[int, dict]:
    """Per set of rows: row count and the sums of ranks, squared ranks and rank products.

    Each task turns its rows into one rank matrix per set and adds up ``R.T @ R``
    with numpy; the partial sums (bounded by sets x features^2) are then added by a
    grouped aggregate.  Absent features hold NULL and contribute nothing.
    """
    d = len(feats)

    def partial(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            for number, grp in pdf.groupby("_set"):
                r = grp[feats].to_numpy(dtype=float)
                r = np.nan_to_num(r, nan=0.0)
                cur = acc.setdefault(int(number), [0, np.zeros(d), np.zeros((d, d))])
                cur[0] += len(grp)
                cur[1] += r.sum(axis=0)
                cur[2] += r.T @ r
        for number, (n, s, g) in acc.items():
            idx = np.arange(d)
            yield pd.DataFrame({
                "_set": number, "a": np.repeat(idx, d), "b": np.tile(idx, d),
                "n": n, "sa": np.repeat(s, d), "sab": g.ravel()})

    sums = (wide.select("_set", *feats)
            .mapInPandas(partial, "_set int, a int, b int, n long, sa double, sab double")
            .groupBy("_set", "a", "b")
            .agg(F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("sab").alias("sab")))
    out: dict[int, dict] = {}
    for r in sums.collect():
        st = out.setdefault(r["_set"], {})
        a, b = feats[r["a"]], feats[r["b"]]
        st["_n"] = r["n"]
        if a == b:
            st[f"{a}__s"] = r["sa"]
            st[f"{a}__q"] = r["sab"]
        elif r["a"] < r["b"]:
            st[f"{a}__x__{b}"] = r["sab"]
    return out


def _rank_corr(st: dict | None, lev: dict | None, a: str, b: str) -> float | None:
    if not st or st["_n"] < 2 or not lev or (lev.get(a) or 0) < 2 or (lev.get(b) or 0) < 2:
        return None
    n = st["_n"]
    sa, qa, sb, qb = st[f"{a}__s"], st[f"{a}__q"], st[f"{b}__s"], st[f"{b}__q"]
    if a == b:
        sab = qa
    else:
        key = f"{a}__x__{b}" if f"{a}__x__{b}" in st else f"{b}__x__{a}"
        sab = st[key]
    va, vb = n * qa - sa * sa, n * qb - sb * sb
    if va <= 0 or vb <= 0:
        return None
    r = (n * sab - sa * sb) / (va * vb) ** 0.5
    return max(-1.0, min(1.0, r))
