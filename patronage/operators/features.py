"""Build the customer feature table and its customer lifetime value (CLTV) score."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.ages import AgeClasses
from patronage.functions.times import elapsed_days
from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.joins import with_table_stats
from patronage.operators.mix import Mix
from patronage.operators.ranking import get_top_rows
from patronage.operators.rollup import summarize_customers
from patronage.operators.scaling import min_max_scale
from patronage.sources.schemas import (
    CATEGORICALS,
    FLAGS,
    MEASURES,
    PURCHASE_KEY,
    require_columns,
)
from patronage.sources.scratch import materialize

# The fallback frequency when the mean gap is null, and the offset in months added to every customer's lifespan.
DEFAULT_FREQUENCY = 0.1
LIFESPAN_OFFSET = 0.1

# Columns required to compute recency and lifetime value.
CLTV_INPUT_COLUMNS = [
    "customer_id",
    "n_orders",
    "mean_spend",
    "mean_gap_days",
    "life_months",
    "last_ts",
]

# The shop's standard product categories and payment methods.
CATEGORIES = ("apparel", "garden", "pantry", "toys")
PAYMENT_METHODS = ("card", "cash", "wallet")


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for a feature table.

    Levels left as ``None`` are inferred from the data. ``label_ages`` adds the age class label to its one-hot columns.
    """

    ages: AgeClasses = AgeClasses()
    categories: tuple[str, ...] | None = None
    payment_methods: tuple[str, ...] | None = None
    single_order_gap: float | None = 0.0
    label_ages: bool = False

    def mixes(self, purchases: DataFrame) -> list[Mix]:
        """Return the product category mix and the payment method mix."""

        def build_mix(column: str, prefix: str, levels: Sequence[str] | None) -> Mix:
            return (
                Mix.discover(purchases, column, prefix)
                if levels is None
                else Mix(column, prefix, tuple(levels))
            )

        return [
            build_mix("product_category", "category", self.categories),
            build_mix("payment_method", "payment", self.payment_methods),
        ]


# Features used to train the churn models.
MODEL_FEATURES = FeatureSpec(AgeClasses((18, 30, 70)), CATEGORIES, PAYMENT_METHODS)

# Features for exploration: finer age classes that include 18-year-olds, and a null mean gap for one-time buyers.
EXPLORATORY_FEATURES = FeatureSpec(
    AgeClasses(floor=0),
    CATEGORIES,
    PAYMENT_METHODS,
    single_order_gap=None,
    label_ages=True,
)


def with_lifetime_value(summaries: DataFrame) -> DataFrame:
    """Add the metrics computed relative to all customers: ``recency_days``, ``cltv`` and its components.

    The score is the product of three components, each min-max scaled across customers, so it is a unitless value in
    [0, 1]. The components are mean spend, ``fidelity`` (order count times ``frequency``) and ``lifespan`` in months.
    ``frequency`` is the maximum mean gap across customers minus the customer's own, in days.

    ``summaries`` is read three times, so it should be a stored or materialised table.
    """
    stats_df = with_table_stats(
        summaries, _slowest=F.max("mean_gap_days"), _latest=F.max("last_ts")
    )
    frequency = F.coalesce(
        F.col("_slowest") - F.col("mean_gap_days"), F.lit(DEFAULT_FREQUENCY)
    )
    components_df = stats_df.withColumns(
        {
            "recency_days": elapsed_days(F.col("last_ts"), F.col("_latest")),
            "frequency": frequency,
            "fidelity": F.col("n_orders") * frequency,
            "lifespan": F.col("life_months") + LIFESPAN_OFFSET,
        }
    ).drop("_slowest", "_latest")
    scaled_df = min_max_scale(
        components_df,
        spend_scaled="mean_spend",
        fidelity_scaled="fidelity",
        lifespan_scaled="lifespan",
    )
    return scaled_df.withColumn(
        "cltv", F.expr("spend_scaled * fidelity_scaled * lifespan_scaled")
    )


def compute_lifetime_values(
    purchases: DataFrame, single_order_gap: float | None = 0.0, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute lifetime value from raw purchases, aggregating only its inputs and the summary columns in ``keep``."""
    summaries_df = summarize_customers(
        filter_usable_purchases(purchases), single_order_gap
    )
    return with_lifetime_value(
        materialize(summaries_df.select(*CLTV_INPUT_COLUMNS, *keep))
    )


def build_customer_features(
    purchases: DataFrame, spec: FeatureSpec = MODEL_FEATURES
) -> DataFrame:
    """Build one row per customer from raw purchases: spend, cadence, recency, age class, purchase mix and CLTV."""
    require_columns(
        purchases, [*PURCHASE_KEY, *MEASURES, *FLAGS, *CATEGORICALS], "the purchase log"
    )
    usable_df = filter_usable_purchases(purchases)
    mixes = spec.mixes(usable_df)
    summaries_df = materialize(
        summarize_customers(usable_df, spec.single_order_gap, mixes, median=True)
    )

    share_cols = [name for mix in mixes for name in mix.names]
    base_cols = [name for name in summaries_df.columns if name not in share_cols]
    age_cols = (
        {"age_class": spec.ages.label("age")} if spec.label_ages else {}
    ) | spec.ages.one_hot("age")
    return (
        with_lifetime_value(summaries_df)
        .withColumns(age_cols)
        .select(*base_cols, "recency_days", *age_cols, *share_cols, "cltv")
    )


def get_top_customers(customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the customers with the highest ``cltv``, with their rank in ``place``. Ties are broken by ascending ID."""
    return get_top_rows(
        customers.filter(F.isnotnull("cltv")), [-F.col("cltv"), "customer_id"], limit
    )


def count_infrequent_buyers(summaries: DataFrame) -> DataFrame:
    """Count customers with an above-average mean gap between purchases, grouped by order count."""
    counts_df = (
        summaries.filter(F.isnotnull("mean_gap_days"))
        .groupBy("n_orders", "mean_gap_days")
        .count()
    )
    stats_df = with_table_stats(
        materialize(counts_df),
        average=F.expr("sum(mean_gap_days * count) / sum(count)"),
    )
    return (
        stats_df.filter("mean_gap_days > average")
        .groupBy("n_orders")
        .agg(F.sum("count").alias("n_customers"))
    )


def compute_mean_spend_by(customers: DataFrame, *group_by: str) -> DataFrame:
    """Compute mean total spend per combination of non-null ``group_by`` values, weighting customers equally."""
    grouped = customers.dropna(subset=list(group_by)).groupBy(*group_by)
    return grouped.agg(
        F.count("*").alias("n_customers"),
        F.avg("total_spend").alias("mean_total_spend"),
    )
