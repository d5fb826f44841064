"""SQL fragments shared by multiple queries."""


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a ratio of counts, rounded half-even. The ratio is null if the denominator is zero."""
    return f"round_even({10**decimals} * ({numerator})::DOUBLE / nullif({denominator}, 0), 0) / {10**decimals}"


def min_max_scale_sql(expr: str, window: str = "") -> str:
    """Build SQL that min-max scales ``expr`` to [0, 1] over ``window``, or over all rows by default."""
    min_expr, max_expr = (
        f"{agg_func}({expr}) OVER ({window})" for agg_func in ("min", "max")
    )
    return f"({expr} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"


def cells(table: str, columns: list[str], cast_type: str, extra_exprs: str = "") -> str:
    """Build SQL that unpivots ``columns`` into ``column_name`` and ``value``, dropping null values.

    ``extra_exprs`` is appended to the select list.
    """
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::{cast_type} AS value, {extra_exprs} FROM {table} WHERE {name} IS NOT NULL"
        for name in columns
    )


def pearson_sql(column_a: str, column_b: str) -> str:
    """Build SQL for a Pearson correlation, which is null if either column is constant where both are non-null."""
    non_null_filter = f"FILTER ({column_a} IS NOT NULL AND {column_b} IS NOT NULL)"
    return f"""CASE WHEN count(DISTINCT {column_a}) {non_null_filter} > 1 AND count(DISTINCT {column_b}) {non_null_filter} > 1
               THEN corr({column_a}, {column_b}) END"""


def correlation_matrix_sql(
    table: str, key: str, columns: list[str], decimals: int | None = None
) -> str:
    """Build SQL for the pairwise-complete correlation matrix of ``columns``."""
    corr_expr = pearson_sql("a.value", "b.value")
    unpivot_sql = " UNION ALL ".join(
        f"SELECT {key} AS id, '{name}' AS name, {name}::DOUBLE AS value FROM {table}"
        for name in columns
    )
    return f"""
    WITH long AS ({unpivot_sql} UNION ALL SELECT NULL, unnest({columns}), NULL)
    SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
           {corr_expr if decimals is None else f"round_even({corr_expr}, {decimals})"} AS corr
    FROM long a JOIN long b ON a.id IS NOT DISTINCT FROM b.id
    GROUP BY a.name, b.name"""


def histogram_sql(values_sql: str, group_by: str, whole: bool = True) -> str:
    """Build SQL for a histogram of ``value`` with 15 equal-width bins per group.

    Set ``whole`` to True for integer values and False for floating-point values.
    """
    cast_type = "HUGEINT" if whole else "DOUBLE"
    bin_expr = (
        "15 * (value - lo) // (hi - lo)"
        if whole
        else "floor(15 * (value - lo) / (hi - lo) + 1e-9)"
    )
    return f"""
    WITH items AS ({values_sql}),
    ranges AS (SELECT {group_by}, min(value)::{cast_type} AS lo, max(value)::{cast_type} AS hi FROM items GROUP BY ALL),
    binned AS (
        SELECT {group_by}, CASE WHEN lo = hi THEN 7 ELSE least({bin_expr}, 14) END::INT AS bin, count(*) AS n
        FROM items JOIN ranges USING ({group_by}) GROUP BY ALL),
    grid AS (SELECT *, unnest(range(15))::INT AS bin, (lo = hi)::INT / 2 AS margin FROM ranges)
    SELECT {group_by}, bin,
           lo - margin + bin * (hi - lo + 2 * margin) / 15 AS low,
           lo - margin + (bin + 1) * (hi - lo + 2 * margin) / 15 AS high,
           coalesce(n, 0) AS n
    FROM grid LEFT JOIN binned USING ({group_by}, bin)"""


def density_sql(values_sql: str, group_by: str) -> str:
    """Build SQL for a Gaussian kernel density estimate of ``value`` at 200 points per group."""
    return f"""
    WITH items AS ({values_sql}),
    ranges AS (
        SELECT {group_by}, count(*) AS n, min(value) AS lo, max(value) AS hi,
               stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM items GROUP BY ALL HAVING lo < hi),
    grid AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM ranges)),
    sums AS (
        SELECT {group_by}, point, x, n, hi - lo AS span,
               sum(exp(-pow((x - value) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS raw
        FROM grid JOIN items USING ({group_by}) GROUP BY ALL)
    SELECT {group_by}, point, x, if(raw < 1e-100, 0, raw) AS density, density * n * span / 15 AS height FROM sums"""


def box_stats_sql(values_sql: str) -> str:
    """Build SQL for the box plot quartiles, whiskers and outlier counts of ``value`` per ``column_name``."""
    return f"""
    WITH items AS ({values_sql}),
    boxes AS (
        SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3
        FROM items GROUP BY ALL)
    SELECT column_name, count(*) AS n, q1, median, q3,
           least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
           greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
           count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS n_low,
           count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS n_high
    FROM items JOIN boxes USING (column_name)
    GROUP BY column_name, q1, median, q3"""


USABLE_PURCHASES_SQL = "(FROM purchases WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL AND returned IS NOT NULL)"


def customer_metrics_sql(
    purchases_sql: str = USABLE_PURCHASES_SQL, single_order_gap: str = "0"
) -> str:
    """Build a subquery that computes all per-customer metrics."""
    return f"""(
    WITH gaps AS (
        SELECT *, date_sub('day', lag(purchase_ts) OVER own, purchase_ts) AS gap
        FROM {purchases_sql} WINDOW own AS (PARTITION BY customer_id ORDER BY purchase_ts)),
    rolled AS (
        SELECT customer_id,
               coalesce(sum(total_amount), 0)::BIGINT AS total_spend, avg(total_amount) AS mean_spend,
               median(product_price::DOUBLE) AS median_price,
               coalesce(sum(quantity), 0)::BIGINT AS total_quantity, avg(quantity) AS mean_quantity,
               avg(returned) AS return_rate, count(*) AS n_orders,
               max(purchase_ts) AS last_ts, min(purchase_ts) AS first_ts,
               avg((isodow(purchase_ts) > 5)::INT) AS weekend_share,
               max((gender IS NOT DISTINCT FROM 'Male')::INT) AS is_male, min(churn) AS churn, min(customer_age) AS age,
               coalesce(round_even(avg(gap), 0), {single_order_gap}) AS mean_gap_days,
               date_diff('month', min(purchase_ts), max(purchase_ts))::INT AS life_months,
               date_sub('day', max(purchase_ts), max(max(purchase_ts)) OVER ()) AS recency_days,
               avg((product_category = 'apparel')::INT) AS category_apparel,
               avg((product_category = 'garden')::INT) AS category_garden,
               avg((product_category = 'pantry')::INT) AS category_pantry,
               avg((product_category = 'toys')::INT) AS category_toys,
               avg((payment_method = 'card')::INT) AS payment_card,
               avg((payment_method = 'cash')::INT) AS payment_cash,
               avg((payment_method = 'wallet')::INT) AS payment_wallet
        FROM gaps GROUP BY customer_id),
    paced AS (SELECT *, coalesce(max(mean_gap_days) OVER () - mean_gap_days, 0.1) AS frequency FROM rolled),
    parts AS (SELECT *, n_orders * frequency AS fidelity, life_months + 0.1::DOUBLE AS lifespan FROM paced),
    scaled AS (
        SELECT *, {min_max_scale_sql("mean_spend")} AS spend_scaled, {min_max_scale_sql("fidelity")} AS fidelity_scaled,
               {min_max_scale_sql("lifespan")} AS lifespan_scaled
        FROM parts)
    SELECT *, spend_scaled * fidelity_scaled * lifespan_scaled AS cltv FROM scaled)"""
