"""Linear model, one-way ANOVA, comparisons between stages and the species report.

The model is ``response ~ sample_title + species`` with treatment coding and the first level of each factor as baseline.
There are few groups and many species, so the species effects are eliminated: each species' rows are centred on its own
mean, which leaves one small system for the group effects, and the species effects follow from those. The fit is one
aggregation per species and one over all species, never a design matrix, and cells may be missing. With ``n_sg`` rows of
species ``s`` in group ``g`` and ``w_s = n_sg / n_s``:

* Groups: ``A a = r``, ``A = diag(sum_s n_sg) - sum_s n_s w_s w_s'``, ``r_g = sum_s n_sg (m_sg - m_s)``, covariance ``s2 C``,
  ``C = A^-1``
* Species ``s``: ``b_s = m_s - w_s a``; the intercept is that of the baseline species, the other terms are differences to it,
  with variance ``s2 (1/n_s + 1/n_0 + d' C d)``, ``d = w_s - w_0``

``RSS = sum_s n_s var_s - r a``, ``df = rows - species - groups + 1`` and ``s2 = RSS / df``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metacohort.functions.stats import f_upper_p, t_two_sided_p
from metacohort.operators.ranking import running_totals_desc
from metacohort.session import cut_lineage

TERM_COLUMNS = ["term", "factor", "level", "estimate", "std_err", "t_value", "p_value"]


@dataclass
class ModelFit:
    """The additive fit: scalars, the group effects, and one row per species kept as a DataFrame."""

    n_obs: int
    tss: float
    rss: float
    df_resid: int
    n_params: int
    groups: list[str]
    group_effects: np.ndarray  # the baseline group's is 0
    group_covariance: np.ndarray  # up to the residual variance; zeros for the baseline group
    species: DataFrame  # species, n, m (mean), v (variance), w (share of each group)


def fit_additive_model(table: DataFrame, response: str = "log_abundance") -> ModelFit:
    """Least squares over the rows of ``sample_title, species`` and a response; rows without a response are left out.

    Raises ValueError when there are no rows, or when groups share too few species to tell their effects apart.
    """
    y = F.col(response)
    table = table.filter(y.isNotNull())
    groups = [r[0] for r in table.select("sample_title").distinct().orderBy("sample_title").collect()]
    if not groups:
        raise ValueError("the species table has no rows to fit")
    own = [F.when(F.col("sample_title") == g, y) for g in groups]
    species = cut_lineage(table.groupBy("species").agg(
        F.count(y).alias("n"), F.avg(y).alias("m"), F.var_pop(y).alias("v"),
        F.array(*[F.count(c) / F.count(y) for c in own]).alias("w"),
        F.array(*[F.coalesce(F.avg(c) - F.avg(y), F.lit(0.0)) for c in own]).alias("d"),
    ))
    n, (w, d), k = F.col("n"), (F.col("w"), F.col("d")), range(len(groups))
    s = species.agg(
        F.count(F.lit(1)).alias("species"), F.sum(n).alias("rows"), (F.sum(n * F.col("m")) / F.sum(n)).alias("mean"),
        F.sum(n * F.col("v")).alias("within"),
        F.array(*[F.sum(n * w[g]) for g in k]).alias("sizes"),
        F.array(*[F.sum(n * w[g] * w[h]) for g in k for h in k]).alias("products"),
        F.array(*[F.sum(n * w[g] * d[g]) for g in k]).alias("right"),
    ).first()
    between = species.agg(F.sum(n * (F.col("m") - s["mean"]) ** 2)).first()[0]
    system = (np.diag(s["sizes"]) - np.reshape(s["products"], (len(groups), -1)))[1:, 1:]
    if np.linalg.matrix_rank(system, tol=1e-9 * s["rows"]) < len(groups) - 1:
        raise ValueError("groups share too few species to tell group effects from species effects")
    right, covariance = np.array(s["right"]), np.zeros((len(groups), len(groups)))
    covariance[1:, 1:] = np.linalg.inv(system)
    effects = covariance @ right
    params = len(groups) + s["species"] - 1
    rss = max(s["within"] - float(right[1:] @ effects[1:]), 0.0)
    return ModelFit(s["rows"], s["within"] + between, rss, s["rows"] - params, params, groups, effects, covariance, species)


def _term_rows(df: DataFrame, df_resid: int) -> DataFrame:
    t = F.try_divide(F.col("estimate"), F.when(F.col("std_err") > 0, F.col("std_err")))
    return df.withColumn("t_value", t).withColumn("p_value", t_two_sided_p(F.col("t_value"), df_resid)).select(*TERM_COLUMNS)


def linear_model_terms(spark: SparkSession, fit: ModelFit) -> DataFrame:
    """One row per model term: estimate, standard error, t and two-sided p (the last three NULL without residual freedom)."""
    s2 = fit.rss / fit.df_resid if fit.df_resid > 0 else None
    base = fit.species.orderBy("species").first()
    share = np.array(base["w"])

    def error(variance: float) -> float | None:
        return None if s2 is None else math.sqrt(s2 * variance)

    intercept = base["m"] - float(share @ fit.group_effects)
    rows = [("Intercept", None, None, intercept, error(1 / base["n"] + float(share @ fit.group_covariance @ share)))]
    rows += [
        (f"sample_title[T.{g}]", "sample_title", g, float(fit.group_effects[i]), error(float(fit.group_covariance[i, i])))
        for i, g in enumerate(fit.groups) if i
    ]
    small = spark.createDataFrame(rows, "term string, factor string, level string, estimate double, std_err double")

    def total(terms: list[Column]) -> Column:
        return sum(terms, F.lit(0.0))

    k = range(1, len(fit.groups))
    w = F.col("w")
    effect = F.col("m") - total([w[g] * float(fit.group_effects[g]) for g in k])
    spread = total([(w[g] - float(share[g])) * (w[h] - float(share[h])) * float(fit.group_covariance[g, h]) for g in k for h in k])
    species_terms = fit.species.filter(F.col("species") != base["species"]).select(
        F.concat(F.lit("Species[T."), F.col("species"), F.lit("]")).alias("term"),
        F.lit("species").alias("factor"),
        F.col("species").alias("level"),
        (effect - intercept).alias("estimate"),
        F.sqrt(F.lit(s2).cast("double") * (1 / F.col("n") + 1 / base["n"] + spread)).alias("std_err"),
    )
    return _term_rows(small.unionByName(species_terms), fit.df_resid)


def significant_species(terms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Species terms with ``p_value <= alpha`` (no multiple-testing correction)."""
    return terms.filter((F.col("factor") == "species") & (F.col("p_value") <= alpha)).select(
        F.col("level").alias("species"), "estimate", "std_err", "t_value", "p_value"
    )


def model_summary(spark: SparkSession, fit: ModelFit) -> DataFrame:
    """Observations, degrees of freedom, R squared, F test, log-likelihood, AIC and BIC."""
    n, k = fit.n_obs, fit.n_params
    df_model, df_resid = k - 1, fit.df_resid
    r2 = 1 - fit.rss / fit.tss if fit.tss > 0 else None
    adj = 1 - (1 - r2) * (n - 1) / df_resid if r2 is not None and df_resid > 0 else None
    f = ((fit.tss - fit.rss) / df_model) / (fit.rss / df_resid) if df_model > 0 and df_resid > 0 and fit.rss > 0 else None
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.rss / n) + 1) if fit.rss > 0 and n > 0 else None
    aic = -2 * llf + 2 * k if llf is not None else None
    bic = -2 * llf + k * math.log(n) if llf is not None else None
    row = spark.createDataFrame(
        [(n, df_model, df_resid, r2, adj, f, llf, aic, bic)],
        "n_obs long, df_model long, df_resid long, r_squared double, adj_r_squared double, "
        "f_statistic double, log_likelihood double, aic double, bic double",
    )
    return row.select(
        "n_obs", "df_model", "df_resid", "r_squared", "adj_r_squared", "f_statistic",
        f_upper_p(F.col("f_statistic"), F.col("df_model"), F.col("df_resid")).alias("f_pvalue"),
        "log_likelihood", "aic", "bic",
    )


def species_anova(table: DataFrame, value: str = "abundance", item: str = "species", least_within: float = 0.0) -> DataFrame:
    """One-way ANOVA of each item's values across disease groups.

    A within-group sum of squares of at most ``least_within`` times the total counts as none, which leaves F undefined.
    """
    cells = table.groupBy(item, "sample_title").agg(
        F.count(F.lit(1)).alias("n_g"), F.avg(value).alias("m_g"), F.var_samp(value).alias("v_g")
    )
    per_item = Window.partitionBy(item)
    cells = cells.withColumn(
        "m", F.sum(F.col("n_g") * F.col("m_g")).over(per_item) / F.sum("n_g").over(per_item)
    )
    out = cells.groupBy(item).agg(
        F.count(F.lit(1)).alias("G"),
        F.sum("n_g").alias("n"),
        F.sum(F.col("n_g") * (F.col("m_g") - F.col("m")) ** 2).alias("ssb"),
        F.sum(F.coalesce((F.col("n_g") - 1) * F.col("v_g"), F.lit(0.0))).alias("ssw"),
    )
    dfb = (F.col("G") - 1).cast("int")
    dfw = (F.col("n") - F.col("G")).cast("int")
    ok = (dfb > 0) & (dfw > 0) & (F.col("ssw") > least_within * (F.col("ssw") + F.col("ssb")))
    f = F.when(ok, (F.col("ssb") / dfb) / (F.col("ssw") / dfw))
    return out.select(
        item, dfb.alias("df_between"), dfw.alias("df_within"), f.alias("f_value"),
    ).withColumn("p_value", f_upper_p(F.col("f_value"), F.col("df_between"), F.col("df_within")))


def benjamini_hochberg(tests: DataFrame, p: str = "p_value", q: str = "q_value") -> DataFrame:
    """Add ``q``, the p-values adjusted for the false discovery rate over all rows that have one; NULL without.

    The adjusted value is the least ``rows * p' / rank(p')`` over all ``p' >= p``. Ranks and minima are taken in buckets of
    the distinct p-values, so no task sorts them all. ``tests`` is read twice.
    """
    bucket = F.floor(F.log2(F.greatest(F.col(p), F.lit(1e-300))) * 64)
    distinct = tests.filter(F.col(p).isNotNull()).groupBy(p).agg(F.count(F.lit(1)).alias("_n")).withColumn("_order", -F.col(p))
    ranked = cut_lineage(running_totals_desc(distinct, "_order", ["_n"], bucket).withColumn("_bucket", bucket))
    rows = ranked.agg(F.sum("_n")).first()[0] or 0
    ranked = ranked.withColumn("_raw", F.col(p) * (F.lit(rows) / F.col("cum__n")))
    from_above = Window.partitionBy("_bucket").orderBy(F.desc(p)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = ranked.groupBy("_bucket").agg(F.min("_raw").alias("_low")).select("_bucket", F.min("_low").over(later).alias("_later"))
    adjusted = ranked.withColumn("_own", F.min("_raw").over(from_above)).join(lowest, "_bucket").select(
        p, F.least(F.lit(1.0), "_own", "_later").alias(q))
    # Distinct p-values may be as many as the tests, whatever the size of their files: never broadcast them.
    return tests.join(adjusted.hint("merge"), p, "left").select(*tests.columns, q)


def stage_changes(table: DataFrame, stages: dict[str, str]) -> DataFrame:
    """Change of each species between every two disease stages, with Welch's t-test on ``log_abundance``.

    ``stages`` maps ``sample_title`` to the stage's name, in order of the disease. t and p are NULL when a stage has fewer than
    two runs or neither varies. ``q_value`` is adjusted over all species and pairs of stages.
    """
    order = F.create_map(*[F.lit(v) for i, title in enumerate(stages) for v in (title, i)])
    names = F.array(*map(F.lit, stages.values()))
    cells = cut_lineage(table.groupBy("species", order[F.col("sample_title")].alias("stage")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("abundance").alias("mean"),
        F.avg("log_abundance").alias("log_mean"), F.var_samp("log_abundance").alias("var"),
    ).filter(F.col("stage").isNotNull()))
    pairs = cells.alias("a").join(cells.alias("b"), (F.col("a.species") == F.col("b.species")) & (F.col("a.stage") < F.col("b.stage")))
    # Squared standard errors of the two means.
    one, two = (F.when(F.col(f"{side}.n") > 1, F.col(f"{side}.var") / F.col(f"{side}.n")) for side in "ab")
    varies = one + two > 0
    freedom = (one + two) ** 2 / (one**2 / (F.col("a.n") - 1) + two**2 / (F.col("b.n") - 1))
    tests = pairs.select(
        "a.species", F.get(names, F.col("a.stage")).alias("stage_from"), F.get(names, F.col("b.stage")).alias("stage_to"),
        F.col("a.mean").alias("mean_from"), F.col("b.mean").alias("mean_to"), (F.col("b.mean") - F.col("a.mean")).alias("change"),
        F.when(varies, (F.col("b.log_mean") - F.col("a.log_mean")) / F.sqrt(one + two)).alias("t_value"),
        F.when(varies, freedom).alias("_freedom"),
    )
    tested = tests.withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("_freedom"))).drop("_freedom")
    return benjamini_hochberg(cut_lineage(tested))


def centred_ranks(table: DataFrame, item: str, value: str, by: str = "run_accession") -> DataFrame:
    """``item, ranks``: each item's ranks over the runs less their mean, in order of run; ties share their mean rank.

    ``table`` has a row for every item and run. Items with a single value are left out.
    """
    of_item = Window.partitionBy(item)
    rank = F.rank().over(of_item.orderBy(value)) + (F.count(F.lit(1)).over(Window.partitionBy(item, value)) - 1) / 2
    ranked = table.select(item, by, (rank - (F.count(F.lit(1)).over(of_item) + 1) / 2).alias("rank"))
    lists = ranked.groupBy(item).agg(F.sort_array(F.collect_list(F.struct(by, "rank"))).getField("rank").alias("ranks"))
    return lists.filter(F.exists("ranks", lambda r: r != 0))


def rank_correlations(left: DataFrame, right: DataFrame, items: tuple[str, str], block_size: int = 256) -> DataFrame:
    """Spearman's correlation of every item of ``left`` with every item of ``right``, both from :func:`centred_ranks`.

    Gives both items, the number of ``runs``, ``rho``, its two-sided ``p_value`` (NULL under three runs) and ``q_value``. Items are
    hashed into blocks of about ``block_size``, and one task multiplies one block of each side.
    """
    a, b = items
    blocks = {name: max(1, math.ceil(side.count() / block_size)) for name, side in ((a, left), (b, right))}

    def spread_over(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.withColumn(f"block_{own}", F.pmod(F.xxhash64(own), F.lit(blocks[own])).cast("int")).withColumn(
            f"block_{other}", F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))).groupBy(f"block_{a}", f"block_{b}")

    def multiply(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        if one.empty or two.empty:
            return pd.DataFrame(columns=[a, b, "runs", "rho"])
        x, y = np.stack(one["ranks"]), np.stack(two["ranks"])
        rho = x @ y.T / np.sqrt(np.outer((x**2).sum(axis=1), (y**2).sum(axis=1)))
        return pd.DataFrame({a: np.repeat(one[a].to_numpy(), len(two)), b: np.tile(two[b].to_numpy(), len(one)), "runs": x.shape[1], "rho": rho.ravel()})

    pairs = spread_over(left, a, b).cogroup(spread_over(right, b, a)).applyInPandas(multiply, f"{a} string, {b} string, runs long, rho double")
    # Rounding leaves exact values of -1, 0 and 1 slightly off.
    rho = F.when(F.abs(F.col("rho") - F.round("rho")) <= 1e-12, F.round("rho") + 0.0).otherwise(F.col("rho"))
    freedom = F.col("runs") - 2
    p_value = F.when(F.abs("rho") == 1, 0.0).otherwise(t_two_sided_p(F.col("rho") * F.sqrt(F.try_divide(freedom, 1 - F.col("rho") ** 2)), freedom))
    return benjamini_hochberg(cut_lineage(pairs.withColumn("rho", rho).withColumn("p_value", F.when(freedom > 0, p_value))))


def species_group_report(means: DataFrame, anova: DataFrame, terms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row per species: group means, ANOVA p-value and the model's species term."""
    def mean_of(title: str):
        return F.max(F.when(F.col("sample_title") == title, F.col("mean_abundance")))

    wide = means.groupBy("species").agg(
        mean_of("Stool sample from controls").alias("mean_controls"),
        mean_of("Stool sample from advanced adenoma").alias("mean_advanced_adenoma"),
        mean_of("Stool sample from carcinoma").alias("mean_carcinoma"),
    )
    species_terms = terms.filter(F.col("factor") == "species").select(
        F.col("level").alias("species"), F.col("estimate").alias("model_estimate"), F.col("p_value").alias("model_p")
    )
    return (
        wide.join(anova.select("species", F.col("p_value").alias("anova_p")), "species", "left")
        .join(species_terms, "species", "left")
        .select(
            "species", "mean_controls", "mean_advanced_adenoma", "mean_carcinoma", "anova_p",
            "model_estimate", "model_p",
            F.coalesce(F.col("model_p") <= alpha, F.lit(False)).alias("significant"),
        )
    )
