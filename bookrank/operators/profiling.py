"""Table and column profiles: counts, nulls, distinct values, quantiles, histograms.

Each profile is a single aggregation pass per table (partial aggregation on
every partition, one small final merge) that ends in a long table with one
row per table or column, built with ``unpivot`` instead of driver loops.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookrank.sources.storage import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats counted) and stored columns per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("table_name"), "n_rows",
                           F.lit(len(df.columns)).cast("int").alias("n_columns"))
                   for name, df in tables.items()])


def _per_column(df: DataFrame, name: str, exprs: dict[str, F.Column], value: str) -> DataFrame:
    """One aggregate per column, unpivoted to ``(table_name, column_name, value)``."""
    wide = df.agg(*[e.alias(c) for c, e in exprs.items()])
    return (wide.unpivot([], list(exprs), "column_name", value)
            .select(F.lit(name).alias("table_name"), "column_name", value))


def column_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Position, Spark type name and non-null count of every column."""
    frames = []
    for name, df in tables.items():
        counts = _per_column(df, name, {c: F.count(F.col(c)) for c in df.columns}, "non_null")
        meta = df.sparkSession.createDataFrame(
            [(c, i + 1, f.dataType.simpleString()) for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))],
            "column_name string, position int, data_type string")
        frames.append(counts.join(F.broadcast(meta), "column_name")
                      .select("table_name", "column_name", "position", "data_type", "non_null"))
    return _union(frames)


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """True nulls per column and their share of the table's rows in percent."""
    frames = []
    for name, df in tables.items():
        exprs = {c: F.count_if(F.col(c).isNull()) for c in df.columns}
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[e.alias(c) for c, e in exprs.items()])
        frames.append(wide.unpivot(["_rows"], list(exprs), "column_name", "nulls")
                      .select(F.lit(name).alias("table_name"), "column_name", "nulls",
                              (F.lit(100.0) * F.col("nulls") / F.col("_rows")).alias("null_pct")))
    return _union(frames)


def distinct_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct non-null values per column; text compares byte for byte."""
    return _union([
        _per_column(df, name, {c: F.count_distinct(F.col(c)) for c in df.columns}, "n_distinct")
        for name, df in tables.items()])


def _sketchable(df: DataFrame, c: str) -> F.Column:
    """HLL sketches take ints, longs, strings or bytes; other types go through their canonical text."""
    dt = df.schema[c].dataType
    if isinstance(dt, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return F.col(c)
    return F.col(c).cast("string")


def approx_distinct_values(tables: dict[str, DataFrame], lg_k: int = 14, exact_below: int = 2000) -> DataFrame:
    """HyperLogLog estimates per column, exact where the estimate is small.

    One pass builds a DataSketches HLL sketch per column (``2**lg_k``
    registers; relative standard error about ``1.04 / sqrt(2**lg_k)``, 0.8%
    at the default). Sketches merge across partitions, so the pass is one
    small aggregation whatever the row count. Columns whose estimate is below
    ``exact_below`` are then counted exactly; their distinct sets are small by
    construction, so that second pass shuffles little.
    """
    frames = []
    for name, df in tables.items():
        est = _per_column(df, name, {c: F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k))
                                     for c in df.columns}, "n_distinct_est")
        small = [r["column_name"] for r in est.where(F.col("n_distinct_est") < exact_below)
                 .select("column_name").collect()]
        if small:
            exact = _per_column(df, name, {c: F.count_distinct(F.col(c)) for c in small}, "n_exact")
            est = (est.join(exact.select("column_name", "n_exact"), "column_name", "left")
                   .select("table_name", "column_name",
                           F.coalesce("n_exact", "n_distinct_est").alias("n_distinct_est")))
        frames.append(est.select("table_name", "column_name", F.col("n_distinct_est").cast("bigint")))
    return _union(frames)


def duplicate_count(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows beyond the first of each group equal on ``cols`` (all columns by default).

    Grouping treats null as equal to null. Returns one row, ``duplicates``.
    """
    keys = cols or df.columns
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates")))


def weighted_summary(df: DataFrame, col: str, weight: str) -> DataFrame:
    """:func:`numeric_summary` of a column whose rows stand for ``weight`` rows each.

    Exact: quantiles use ``percentile`` with a frequency, and the sample
    standard deviation comes from weighted power sums.
    """
    c, w = F.col(col), F.col(weight)
    x = df.where(c.isNotNull())
    sw, swx, swx2 = F.sum(w), F.sum(w * c), F.sum(w * c * c)
    var = (swx2 - swx * swx / sw) / (sw - F.lit(1))
    return x.agg(
        F.coalesce(sw, F.lit(0)).cast("bigint").alias("n"), F.min(c).cast("double").alias("min"),
        F.percentile(c, 0.25, w).alias("q1"), F.percentile(c, 0.5, w).alias("median"),
        F.percentile(c, 0.75, w).alias("q3"), F.max(c).cast("double").alias("max"),
        (swx / sw).alias("mean"),
        F.when(sw > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("sd"))


def weighted_box_stats(df: DataFrame, col: str, weight: str, k: float = 1.5) -> DataFrame:
    """:func:`box_stats` of a column whose rows stand for ``weight`` rows each."""
    c, w = F.col(col), F.col(weight)
    q = df.agg(F.percentile(c, 0.25, w).alias("q1"), F.percentile(c, 0.75, w).alias("q3")).first()
    if q["q1"] is None:
        return box_stats(df.where(F.lit(False)), col, k)
    lo, hi = q["q1"] - k * (q["q3"] - q["q1"]), q["q3"] + k * (q["q3"] - q["q1"])
    inside = c.between(lo, hi)
    return df.agg(
        F.lit(q["q1"]).cast("double").alias("q1"), F.percentile(c, 0.5, w).alias("median"),
        F.lit(q["q3"]).cast("double").alias("q3"),
        F.min(F.when(inside, c)).cast("double").alias("lower_whisker"),
        F.max(F.when(inside, c)).cast("double").alias("upper_whisker"),
        F.coalesce(F.sum(F.when((c < lo) | (c > hi), w)), F.lit(0)).cast("bigint").alias("n_outliers"))


def numeric_summary(df: DataFrame, col: str) -> DataFrame:
    """n, min, quartiles (linear interpolation), max, mean and sample sd of ``col``."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"), F.min(c).cast("double").alias("min"),
        F.percentile(c, 0.25).alias("q1"), F.percentile(c, 0.5).alias("median"),
        F.percentile(c, 0.75).alias("q3"), F.max(c).cast("double").alias("max"),
        F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd"))


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None, float | None, float | None]:
    """``(q1, q3, lower_fence, upper_fence)`` from exact linear quartiles (one row to the driver)."""
    row = df.agg(F.percentile(col, 0.25).alias("q1"), F.percentile(col, 0.75).alias("q3")).first()
    if row["q1"] is None:
        return None, None, None, None
    iqr = row["q3"] - row["q1"]
    return row["q1"], row["q3"], row["q1"] - k * iqr, row["q3"] + k * iqr


def box_stats(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (outermost values inside the fences) and outlier count."""
    q1, q3, lo, hi = iqr_fences(df, col, k)
    c = F.col(col)
    if q1 is None:
        return df.agg(*[F.lit(None).cast("double").alias(x) for x in
                        ("q1", "median", "q3", "lower_whisker", "upper_whisker")],
                      F.lit(0).cast("bigint").alias("n_outliers"))
    inside = c.between(lo, hi)
    return df.agg(
        F.lit(q1).cast("double").alias("q1"), F.percentile(c, 0.5).alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        F.min(F.when(inside, c)).cast("double").alias("lower_whisker"),
        F.max(F.when(inside, c)).cast("double").alias("upper_whisker"),
        F.count_if((c < lo) | (c > hi)).cast("bigint").alias("n_outliers"))


def value_counts(df: DataFrame, col: str, min_count: int = 1, count_col: str = "n_rows") -> DataFrame:
    """Rows per non-null value of ``col``, keeping values with at least ``min_count`` rows."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= min_count))


def top_values(df: DataFrame, col: str, n: int, count_col: str = "n_rows") -> DataFrame:
    """The ``n`` most frequent values (ties by value) with ``rank``."""
    from bookrank.operators.ranking import top_n

    counts = value_counts(df, col, count_col=count_col)
    ranked = top_n(counts, [F.col(count_col).desc(), F.col(col).asc()], n)
    return ranked.select("rank", col, count_col)


def _counted_values(df: DataFrame, col: str) -> DataFrame:
    """``(v, n)``: the rows of each non-null value, written so that ``df`` is computed once."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts, "value-counts")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins kept.

    The rows are read once, to count each value; the range and the bins come from these counts.
    """
    values = _counted_values(df, col)
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, n_rows bigint"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / bins
    # A value belongs to the last bin whose lower edge it reaches. Comparing with the edges
    # themselves keeps values that stand on an edge in the right bin, which a rounded quotient does not.
    edges = F.array(*[F.lit(lo + i * width) for i in range(1, bins)]) if width else F.array().cast("array<double>")
    b = F.size(F.filter(edges, lambda e: e <= F.col("v")))
    counts = values.groupBy(b.alias("bin")).agg(F.sum("n").alias("n_rows"))
    axis = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (axis.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def kernel_density(df: DataFrame, col: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian KDE on a grid from min to max, scaled to the count scale of :func:`histogram`.

    Bandwidth is Scott's rule ``sd * n ** (-1/5)``. Values are first reduced to
    ``(value, count)`` pairs; each pair then adds its share to every grid point
    through an array expression, and the per-point sums are one aggregation.
    """
    counts = _counted_values(df, col)
    v, cnt = F.col("v"), F.col("n")
    stats = counts.agg(F.sum(cnt).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"), (F.sum(v * cnt) / F.sum(cnt)).alias("mean")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    if not stats["n"] or stats["n"] < 2 or stats["lo"] == stats["hi"]:
        return spark.createDataFrame([], schema)
    n, lo, hi = stats["n"], float(stats["lo"]), float(stats["hi"])
    sd = math.sqrt(counts.agg(F.sum(cnt * F.pow(v - F.lit(stats["mean"]), 2))).first()[0] / (n - 1))
    h = sd * n ** (-1 / 5)
    step = (hi - lo) / (points - 1)
    scale = (hi - lo) / bins / (h * math.sqrt(2 * math.pi))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = counts.select(F.posexplode(F.transform(
        grid, lambda p: F.col("n") * F.exp(-0.5 * F.pow((F.lit(lo) + p * F.lit(step) - F.col("v")) / F.lit(h), 2))
    )).alias("point", "w"))
    return (contrib.groupBy("point").agg(F.sum("w").alias("s"))
            .select(F.col("point").cast("int"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                    (F.col("s") * F.lit(scale)).alias("density")))

