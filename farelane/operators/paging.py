"""Deterministic pagination of trips: consecutive pages never overlap or skip rows, regardless of storage layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.running import add_row_numbers
from farelane.schema import START

PAGE_SIZE = 1000
PAGE_ORDER = (START, "trip_id", "trip_total")

# Pages that end within this many rows use a top-k, which avoids a full table sort.
MAX_TOP_K = 10_000


def fetch_page(
    rows: DataFrame,
    offset: int,
    limit: int = PAGE_SIZE,
    order: Sequence[str] = PAGE_ORDER,
) -> DataFrame:
    """Return the rows with a ``row_no`` from ``offset + 1`` to ``offset + limit``.

    Nulls sort last, and the remaining columns break ties. Select only the columns needed for a deep page,
    since it sorts the whole table.
    """
    if offset < 0 or limit < 1:
        raise ValueError(
            "a page needs an offset of at least 0 and a limit of at least 1"
        )
    columns = list(dict.fromkeys([*order, *rows.columns]))
    last_row_no = offset + limit
    sort_order = [F.asc_nulls_last(name) for name in columns]
    if last_row_no <= MAX_TOP_K:
        row_no = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
        numbered = (
            rows.orderBy(*sort_order).limit(last_row_no).withColumn("row_no", row_no)
        )
    else:
        numbered = add_row_numbers(rows, sort_order)
    return (
        numbered.where(F.col("row_no").between(offset + 1, last_row_no))
        .select("row_no", *columns)
        .orderBy("row_no")
    )


def compute_page_bounds(trips: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate trips by start time and id, and return each page's row count and first and last key."""
    numbered = add_row_numbers(
        trips.select(START, "trip_id"),
        [F.asc_nulls_last(START), F.asc_nulls_last("trip_id")],
    )
    row_no = F.col("row_no")
    position_in_page = (row_no - 1) % page_size + 1
    key = F.struct(position_in_page.alias("place"), START, "trip_id")
    return (
        numbered.where(
            position_in_page.isin(1, page_size) | (row_no == F.col("all_rows"))
        )
        .groupBy((row_no - position_in_page).alias("page_offset"))
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .select(
            "page_offset",
            F.col("last.place").alias("row_count"),
            F.col("first")[START].alias("first_start"),
            F.col("first.trip_id").alias("first_trip_id"),
            F.col("last")[START].alias("last_start"),
            F.col("last.trip_id").alias("last_trip_id"),
        )
    )
