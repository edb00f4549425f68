"""Derive discount factors, zero-coupon and forward rates from par yields with annual coupons."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, get, isnotnull, lag, lit, posexplode

from tenorline.conventions import STANDARD_TENORS, Tenor
from tenorline.functions.arrays import map_matrix
from tenorline.operators.curves import get_curves_with_maturities, yield_column

# Discount factors below this threshold indicate rounding error or an invalid curve.
MIN_DISCOUNT_FACTOR = 1e-6


def bootstrap_zero_curves(
    yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Return the discount factor and zero rate for each quoted whole-year maturity.

    Curves without a one-year quote are skipped.
    """
    bond_tenors = [tenor for tenor in tenors if tenor.months % 12 == 0]
    maturities = [tenor.maturity for tenor in bond_tenors]
    years = [tenor.months // 12 for tenor in bond_tenors]
    if years[:1] != [1]:
        raise ValueError("Bootstrapping starts from a one-year tenor")

    columns = list(map(yield_column, maturities))
    factors = map_matrix(
        lambda par: _bootstrap_discount_factors(np.array(years), par / 100), *columns
    )
    growth = F.pow("discount_factor", -1 / get(lit(years), "bond"))
    return (
        get_curves_with_maturities(yields, maturities, at_least=1)
        .where(isnotnull(columns[0]))
        .select(
            "economy_id",
            "obs_date",
            posexplode(factors).alias("bond", "discount_factor"),
        )
        .where(isnotnull("discount_factor"))
        .select(
            "economy_id",
            "obs_date",
            get(lit(maturities), "bond").alias("maturity"),
            "discount_factor",
            (100 * (growth - 1)).alias("zero_pct"),
        )
    )


def compute_forward_rates(
    yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Compute annualized forward rates between consecutive quoted maturities of each curve."""
    years = create_map(*(lit(x) for t in tenors for x in (t.maturity, t.months // 12)))
    curve_window = Window.partitionBy("economy_id", "obs_date").orderBy("to_year")
    from_year = lag("to_year", 1, 0).over(curve_window)
    growth = lag("discount_factor", 1, 1.0).over(curve_window) / col("discount_factor")
    return (
        bootstrap_zero_curves(yields, tenors)
        .withColumn("to_year", years[col("maturity")])
        .select(
            "economy_id",
            "obs_date",
            from_year.alias("from_year"),
            "to_year",
            (100 * (F.pow(growth, 1 / (col("to_year") - from_year)) - 1)).alias(
                "forward_pct"
            ),
        )
    )


def _bootstrap_discount_factors(
    years: np.ndarray, par_yields: np.ndarray
) -> np.ndarray:
    """Return the discount factors at ``years`` for a batch of curves.

    The result is NaN for unquoted maturities and from a curve's first invalid factor onward.
    """
    grid = np.full((len(par_yields), years[-1]), np.nan)
    grid[:, years - 1] = par_yields
    # Every row starts with a quote, so interpolating the flattened grid fills interior gaps from
    # the same row only. Values interpolated after a row's last quote are never returned.
    quoted_idx = np.flatnonzero(~np.isnan(grid))
    coupons = np.interp(
        np.arange(grid.size), quoted_idx, grid.flat[quoted_idx]
    ).reshape(grid.shape)

    factors = np.empty_like(coupons)
    annuity = np.zeros(len(par_yields))
    for year, coupon in enumerate(coupons.T):
        factor = (1 - coupon * annuity) / np.where(coupon == -1, np.nan, 1 + coupon)
        factors[:, year] = np.where(factor >= MIN_DISCOUNT_FACTOR, factor, np.nan)
        annuity = annuity + factors[:, year]
    return np.where(np.isnan(par_yields), np.nan, factors[:, years - 1])
