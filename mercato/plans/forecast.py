"""Monthly revenue forecasts per region.

The marketplace's revenue per day follows a trend, in which recent months count more, times a factor
for each month of the year; regions take their recent share of it. Spark sums the sales of each month
and region, and the model is fitted to these few sums.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import month_start
from mercato.plans.views import Tables, regional_sales

TREND_HALF_LIFE = 9.0  # months until a month counts half in the trend
SHARE_HALF_LIFE = 12.0  # the same for the regions' shares
DAMPING = 0.9  # growth of each month ahead against that of the month before
PRIOR_YEARS = 4.0  # average years against which a month's own years are weighed


@dataclass
class RevenueModel:
    """Revenue per day at the last month before ``start`` and its growth per month, the factor of each
    month of the year, and each region's share."""

    start: date
    level: float
    growth: float
    season: dict[int, float]
    shares: dict[str, float]

    def forecast(self, ahead: int) -> tuple[date, dict[str, float]]:
        """Last day and revenue by region of the month ``ahead`` months after the first one."""
        years, month = divmod(self.start.month - 1 + ahead, 12)
        year, month = self.start.year + years, month + 1
        days = monthrange(year, month)[1]
        grown = self.growth * sum(DAMPING ** k for k in range(ahead + 1))
        total = max(0.0, self.level + grown) * days * self.season[month]
        return date(year, month, days), {r: total * share for r, share in self.shares.items()}

    def rows(self) -> list[tuple[str, str, float]]:
        """The model as (parameter, of what, value)."""
        return [("start", str(self.start), 0.0), ("level", "", self.level), ("growth", "", self.growth),
                *(("season", str(m), v) for m, v in self.season.items()),
                *(("share", r, v) for r, v in self.shares.items())]


def _half(age: np.ndarray, half_life: float) -> np.ndarray:
    return 0.5 ** (age / half_life)


def fit_revenue(sums: dict[tuple[date, str], float], regions: list[str], start: date) -> RevenueModel:
    """Fit to the revenue by (first day of the month, region). Months without sales count as 0."""
    number = {m: (start.year - m.year) * 12 + start.month - m.month for m, _ in sums}
    n = max(number.values(), default=1)
    revenue = np.zeros((n, len(regions)))
    for (month, region), total in sums.items():
        revenue[n - number[month], regions.index(region)] += total
    months = [divmod(start.year * 12 + start.month - 1 - n + k, 12) for k in range(n)]
    daily = revenue.sum(axis=1) / [monthrange(y, m + 1)[1] for y, m in months]
    age = np.arange(n)[::-1].astype(float)
    root = np.sqrt(_half(age, TREND_HALF_LIFE))
    line = np.stack([np.ones(n), -age], axis=1)
    level, growth = np.linalg.lstsq(line * root[:, None], daily * root, rcond=None)[0]
    # What a month would have had if only the trend moved revenue within its year.
    trend, expected = np.maximum(line @ (level, growth), 0), np.zeros(n)
    for year in {y for y, _ in months}:
        own = np.array([y == year for y, _ in months])
        expected[own] = daily[own].mean() * trend[own] / max(trend[own].mean(), 1e-9)
    prior = PRIOR_YEARS * daily.mean() + 1e-9
    of = np.array([m + 1 for _, m in months])
    season = {m: float((daily[of == m].sum() + prior) / (expected[of == m].sum() + prior))
              for m in range(1, 13)}
    weighted = (revenue * _half(age, SHARE_HALF_LIFE)[:, None]).sum(axis=0)
    shares = weighted / max(weighted.sum(), 1e-9)
    return RevenueModel(start, float(level), float(growth), season,
                        dict(zip(regions, shares.tolist(), strict=True)))


def train_revenue_model(t: Tables, start: date) -> RevenueModel:
    """Learn from the sales of orders purchased before ``start``, the first day of a month."""
    regions = sorted(r.region for r in t["brazil_states"].select("region").distinct().collect()
                     if r.region is not None)
    bought = "order_purchase_timestamp"
    early = t | {"market_orders": t["market_orders"].where(F.to_date(bought) < F.lit(start))}
    sums = (regional_sales(early, categories=False).where(F.col("region").isNotNull())
            .groupBy(month_start(bought).alias("month"), "region").agg(F.sum("price").alias("total"))
            .collect())
    return fit_revenue({(r.month, r.region): r.total for r in sums}, regions, start)


def forecast_revenue(spark: SparkSession, model: RevenueModel, months: int = 6) -> DataFrame:
    """(date_truncated, region, forecast_revenue) of the next months."""
    rows = [(end, region, revenue) for end, by_region in map(model.forecast, range(months))
            for region, revenue in by_region.items()]
    return spark.createDataFrame(rows, "date_truncated date, region string, forecast_revenue double")
