"""Feature scaling.

MLlib's scalers are not used because their conventions differ from this project's score definitions: they map a constant
column to 0.5 rather than 0, and divide by the sample rather than the population standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import rescaled
from patronage.operators.joins import with_table_stats


def min_max_scale(df: DataFrame, **sources: str) -> DataFrame:
    """For each ``name=source``, add the source column scaled to [0, 1]. Constant columns map to 0; nulls stay null."""
    bounds = {
        f"_{name}": F.array(F.min(source), F.max(source))
        for name, source in sources.items()
    }
    scaled = {
        name: rescaled(F.col(source), F.get(f"_{name}", 0), F.get(f"_{name}", 1))
        for name, source in sources.items()
    }
    return with_table_stats(df, **bounds).withColumns(scaled).drop(*bounds)


@dataclass(frozen=True)
class Standardizer:
    """A z-score scaler whose fitted means and population standard deviations can be applied to any table."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Fit ``columns`` in one scan. A constant column gets a standard deviation of 1, so it scales to exactly 0."""
        unpivoted = df.select(F.posexplode(F.array(*columns).cast("array<double>")))
        stats_expr = F.expr(
            "IF(min(col) < max(col), array(avg(col), stddev_pop(col)), array(min(col), 1D))"
        )
        stats_by_index = dict(
            unpivoted.dropna().groupBy("pos").agg(stats_expr).collect()
        )
        means, stddevs = zip(
            *[stats_by_index.get(index, (0.0, 1.0)) for index in range(len(columns))],
            strict=True,
        )
        return cls(tuple(columns), means, stddevs)

    @classmethod
    def identity(cls, columns: Sequence[str]) -> "Standardizer":
        """Return a standardizer that leaves values unchanged."""
        return cls(tuple(columns), (0.0,) * len(columns), (1.0,) * len(columns))

    def vector(self) -> Column:
        """Return the standardized columns as a single ``array<double>``."""
        return F.expr(f"array({', '.join(self._expressions())})")

    def apply(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the fitted columns replaced by their standardized values."""
        return df.withColumns(
            dict(zip(self.columns, map(F.expr, self._expressions()), strict=True))
        )

    def _expressions(self) -> list[str]:
        column_stats = zip(self.columns, self.means, self.deviations, strict=True)
        return [
            f"(double(`{name}`) - {mean!r}D) / {stddev!r}D"
            for name, mean, stddev in column_stats
        ]
