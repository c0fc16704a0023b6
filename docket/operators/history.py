"""The weight history: cleaning, the extreme-value band, histograms, quantiles
and a value mixture model.

The band is exact and found without a global sort: values are counted per
distinct weight, the distinct weights are cut into about a thousand ranges at
approximate quantiles, range totals locate the range holding each wanted rank,
and so on within that range until it is small enough to be ordered.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docket.config import EXTREME_VALUE_ALPHA

#: Ranges that a set of weights is cut into at a time.
CUTS = 1000
BAND_SCHEMA = "n bigint, lower double, upper double"


def weight_baseline(history: DataFrame) -> DataFrame:
    """One row per ``record_id`` with a usable weight: ``record_id, weight``.

    Rows sharing a record id are copies, so any one of them stands for it.
    Zeros, typos and repeated values are real history and stay.
    """
    return (history.select("record_id", "weight")
            .filter(F.col("weight").isNotNull() & ~F.isnan("weight"))
            .dropDuplicates(["record_id"]))


def _range_of_rank(part: DataFrame, rank: int) -> tuple[DataFrame, int]:
    """The one of about ``CUTS`` ranges of ``part`` that holds ``rank``, and the
    rank within it."""
    cuts = part.approxQuantile("v", [i / CUTS for i in range(1, CUTS)], 0.25 / CUTS)
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)}), math.inf]
    ranges = Bucketizer(splits=splits, inputCol="v", outputCol="range").transform(part)
    for row in ranges.groupBy("range").agg(F.sum("c").alias("n")).orderBy("range").collect():
        if rank <= row["n"]:
            return ranges.filter(F.col("range") == row["range"]).drop("range"), rank
        rank -= row["n"]
    raise ValueError("the rank is beyond the last value")


def select_ranks(values: DataFrame, column: str, ranks: list[int], n: int | None = None,
                 values_per_task: int = 1_000_000) -> dict[int, float]:
    """Exact k-th smallest values (1-based, repeats counted) for a few ranks.

    One aggregation counts each distinct value. While there are more than
    ``values_per_task`` of them, approximate quantiles cut them into ranges and
    only the one that holds the wanted rank is kept. The driver sees ``CUTS``
    numbers a time, whatever the size. What is left is ordered in one task.
    """
    n = values.count() if n is None else n
    if missing := [k for k in ranks if not 1 <= k <= n]:
        raise ValueError(f"ranks {missing} are outside 1..{n}")
    counted = values.select(F.col(column).alias("v")).groupBy("v").agg(F.count("*").alias("c")).persist()

    def order(part: DataFrame, *wanted: int) -> list[float]:
        upto = part.select("v", F.sum("c").over(Window.orderBy("v")).alias("upto"))
        return [float(v) for v in upto.agg(*(F.min(F.when(F.col("upto") >= k, F.col("v"))) for k in wanted)).first()]

    ranks = sorted(set(ranks))
    if not ranks:
        found = []
    elif counted.count() <= values_per_task:
        found = order(counted, *ranks)
    else:
        found = []
        for k in ranks:
            part, rank = _range_of_rank(counted, k)
            while part.count() > values_per_task:
                part, rank = _range_of_rank(part, rank)
            found += order(part, rank)
    counted.unpersist()
    return dict(zip(ranks, found))


def band_ranks(n: int, alpha: str = EXTREME_VALUE_ALPHA) -> tuple[int, int]:
    """Ranks (ascending) of the band edges: the m-th smallest and the m-th
    largest, m being the smallest count with m / n >= alpha."""
    m = math.ceil(Fraction(alpha) * n)
    return m, n - m + 1


def extreme_value_band(baseline: DataFrame, column: str = "weight",
                       alpha: str = EXTREME_VALUE_ALPHA) -> tuple[int, float | None, float | None]:
    """``(n, lower, upper)``: a value v passes the extreme-value check when
    ``lower <= v <= upper``. With no history both edges are None and every
    value passes."""
    n = baseline.count()
    if n == 0:
        return 0, None, None
    lo_rank, hi_rank = band_ranks(n, alpha)
    found = select_ranks(baseline, column, [lo_rank, hi_rank], n=n)
    return n, found[lo_rank], found[hi_rank]


def band_frame(spark: SparkSession, band: tuple[int, float | None, float | None]) -> DataFrame:
    return spark.createDataFrame([band], BAND_SCHEMA)


def approx_band(baseline: DataFrame, column: str = "weight", alpha: str = EXTREME_VALUE_ALPHA,
                accuracy: int = 10000) -> DataFrame:
    """The band from mergeable quantile sketches in one aggregation: the
    lower edge is the ``alpha`` quantile of the weights, the upper edge the
    negated ``alpha`` quantile of the negated weights (the m-th largest is
    the m-th smallest of the negations). Each edge lands within about
    n / accuracy ranks of the exact one; with no history both are null."""
    p = F.lit(float(Fraction(alpha)))
    return baseline.agg(
        F.count("*").alias("n"),
        F.percentile_approx(F.col(column), p, F.lit(accuracy)).alias("lower"),
        (-F.percentile_approx(-F.col(column), p, F.lit(accuracy))).alias("upper"),
    )


def approx_quantiles(baseline: DataFrame, probabilities: list[float], column: str = "weight",
                     accuracy: int = 10000) -> DataFrame:
    """One row per probability q with a value whose rank is within about
    n / accuracy of ceil(q n)."""
    agg = baseline.agg(F.percentile_approx(column, F.array(*[F.lit(q) for q in probabilities]),
                                           F.lit(accuracy)).alias("vals"))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    return (agg.filter(F.col("vals").isNotNull())
          .select(F.inline(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value")))))


def value_histogram(baseline: DataFrame, bins: int = 100, column: str = "weight") -> DataFrame:
    """Equal-width density histogram: ``bin, bin_lower, bin_upper, count, density``.

    Every bin is listed, empty or not; the maximum falls in the last bin. A
    constant history has one bin with a null density.
    """
    spark = baseline.sparkSession
    # Three numbers, read with one small job, bound the bins.
    stats = baseline.agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if n == 0:
        return spark.createDataFrame([], "bin int, bin_lower double, bin_upper double, count bigint, density double")
    w = (hi - lo) / bins
    which = (F.lit(0) if hi == lo else
             F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int"))
    counts = baseline.groupBy(which.alias("bin")).agg(F.count("*").alias("count"))
    bin_ids = spark.range(1 if hi == lo else bins).select(F.col("id").cast("int").alias("bin"))
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return (bin_ids.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_upper"),
                    count.alias("count"),
                    (count / F.lit(n * w) if w > 0 else F.lit(None).cast("double")).alias("density")))


def fit_mixture(baseline: DataFrame, k: int = 3, column: str = "weight", seed: int = 7,
                max_iter: int = 200, restarts: int = 5) -> DataFrame:
    """A ``k``-component normal mixture of the weights, fitted by distributed
    EM (``pyspark.ml`` Gaussian mixture): ``component, weight, mean, std,
    log_likelihood``.

    The log-likelihood it maximises is that of the mixture, sum of
    log(sum of p_k N(x; mu_k, s_k)), so the components are real modes. EM
    finds a local optimum that depends on its random start, so it is run
    from ``restarts`` starts and the fit with the highest log-likelihood is
    kept. Each pass reads every distinct weight once, with the number of its
    records. An empty history has no components.
    """
    if baseline.isEmpty():
        return baseline.sparkSession.createDataFrame(
            [], "component int, weight double, mean double, std double, log_likelihood double")
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.feature import VectorAssembler

    points = (VectorAssembler(inputCols=[column], outputCol="features")
              .transform(baseline.groupBy(column).agg(F.count("*").cast("double").alias("records"))).persist())

    def fit(attempt: int):
        return GaussianMixture(k=k, seed=seed + attempt, maxIter=max_iter, featuresCol="features", weightCol="records").fit(points)

    try:
        with ThreadPoolExecutor(max_workers=restarts) as pool:
            models = list(pool.map(fit, range(restarts)))
    finally:
        points.unpersist()
    best = max(models, key=lambda m: m.summary.logLikelihood)
    # The fitted model is k small rows of parameters.
    params = best.gaussiansDF.collect()
    components = [(i, float(w), float(p["mean"][0]), float(p["cov"].toArray()[0][0]) ** 0.5)
                  for i, (w, p) in enumerate(zip(best.weights, params))]
    return (baseline.sparkSession
            .createDataFrame(components, "component int, weight double, mean double, std double")
            .withColumn("log_likelihood", F.lit(float(best.summary.logLikelihood))))


def mixture_density(points: DataFrame, mixture: DataFrame, column: str = "x") -> DataFrame:
    """Density of a fitted mixture at every value of ``column``: the weighted
    sum of the component normal densities (the mixture is k rows, gathered
    into one array by a scalar subquery)."""
    comps = mixture.agg(F.collect_list(F.struct("weight", "mean", "std")).alias("c")).select("c").scalar()
    x = F.col(column)

    def term(acc, c):
        z = (x - c["mean"]) / c["std"]
        return acc + c["weight"] * F.exp(-0.5 * z * z) / (c["std"] * F.lit((2 * math.pi) ** 0.5))

    staged = points.withColumn("__components", comps)
    return (staged.withColumn("density", F.aggregate(F.col("__components"), F.lit(0.0), term))
            .drop("__components"))
