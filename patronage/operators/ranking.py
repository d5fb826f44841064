"""Top-N row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_top_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, descending: bool = False
) -> DataFrame:
    """Return the top ``n`` rows, with the 1-based row number in ``place``.

    Each task keeps only its local top ``n`` rows, which avoids a full sort or shuffle.
    """
    top_rows = df.orderBy(*order, ascending=not descending).limit(n)
    row_array = F.collect_list(
        F.struct(F.struct(*order).alias("rank"), F.struct(*df.columns).alias("row"))
    )
    ranked = top_rows.agg(
        F.sort_array(row_array, asc=not descending).alias("rows")
    ).select(F.posexplode("rows"))
    return ranked.select((F.col("pos") + 1).alias("place"), "col.row.*")
