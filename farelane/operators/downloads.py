"""Paginated downloads: select each extract's responses, assemble its lines, and find the offset to resume from.

The page for an offset is its latest successful response. An extract includes pages in ascending offset
order. It ends after the first partial page (it is then complete), or before the first page that is not
contiguous with the preceding ones.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.csv_text import data_lines
from farelane.operators.running import add_preceding_totals
from farelane.session import run_concurrently
from farelane.sources.result_csv import write_result_csv
from farelane.sources.scratch import materialize
from farelane.sources.trip_csv import write_csv_lines

logger = logging.getLogger(__name__)

HTTP_OK = 200
OFFSETS_PER_BLOCK = 1_000_000


def get_download_progress(responses: DataFrame) -> DataFrame:
    """Return each extract's accepted page and row counts, completion status, resume offset and failure count."""
    return _aggregate_progress(_index_pages(_count_lines(responses)))


def assemble_downloads(
    responses: DataFrame, csv_folder: str, incomplete_folder: str
) -> DataFrame:
    """Write the data lines of all extracts as one CSV dataset, and list the incomplete extracts.

    Returns the lines, numbered within their extract. They are materialized once, for both the CSV and the result.
    """
    lines, progress = _get_lines_and_progress(responses)
    lines = materialize(lines, "numbered-lines")
    run_concurrently(
        responses.sparkSession,
        partial(write_csv_lines, lines, csv_folder),
        partial(
            write_result_csv, progress.where(~F.col("complete")), incomplete_folder
        ),
    )
    logger.info(
        "extracts that stop before a short page are listed in %s", incomplete_folder
    )
    return lines


def find_page_overlaps(responses: DataFrame) -> DataFrame:
    """Find extracts with trips duplicated across pages, and count those trips and their surplus rows.

    A service that paginates without a stable sort order repeats some trips and skips as many others, so such
    an extract should be downloaded again even if it is complete.
    """
    lines, _ = _get_lines_and_progress(responses)
    return (
        lines.withColumn("trip_id", F.substring_index("line", ",", 1))
        .where(F.col("trip_id") != "")
        .groupBy("extract_id", "trip_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("page_offset").alias("first"),
            F.max("page_offset").alias("last"),
        )
        .where(F.col("first") < F.col("last"))
        .groupBy("extract_id")
        .agg(
            F.count("*").alias("repeated_trips"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
            F.min("first").alias("first_offset"),
        )
    )


def _get_lines_and_progress(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of the accepted pages and the progress of each extract.

    Pages are selected from line counts alone, and the page index is joined to the response bodies once.
    """
    pages = materialize(_index_pages(_count_lines(responses)), "pages")
    progress = _aggregate_progress(pages)
    accepted_pages = pages.join(progress, "extract_id").where(
        F.col("pages_before") < F.col("pages_taken")
    )
    lines = (
        responses.where(_is_successful_response())
        .join(
            accepted_pages.select("request_id", "rows_before").hint("shuffle_hash"),
            "request_id",
        )
        .select(
            "extract_id",
            "page_offset",
            "rows_before",
            F.posexplode(data_lines("body")).alias("place", "line"),
        )
        .select(
            "extract_id",
            (F.col("rows_before") + F.col("place") + 1).alias("row_no"),
            "page_offset",
            "line",
        )
    )
    return lines, progress


def _is_successful_response() -> Column:
    return F.col("status_code").eqNullSafe(HTTP_OK) & F.col("body").isNotNull()


def _count_lines(responses: DataFrame) -> DataFrame:
    """Replace each response body with its ``line_count`` (null if the request failed), for use in page selection."""
    line_count = F.when(_is_successful_response(), F.size(data_lines("body"))).alias(
        "line_count"
    )
    requests = responses.select(
        "request_id", "extract_id", "page_offset", "page_limit", line_count
    )
    return materialize(requests, "requests")


def _index_pages(requests: DataFrame) -> DataFrame:
    """Return one row per extract and requested offset, with its page (if any) and the totals of preceding pages."""
    is_failed = F.col("line_count").isNull()
    successful_id = F.when(~is_failed, F.col("request_id"))
    offsets = requests.groupBy("extract_id", "page_offset").agg(
        F.max(successful_id).alias("request_id"),
        F.max_by("page_limit", successful_id).alias("page_limit"),
        F.max_by("line_count", successful_id).alias("line_count"),
        F.count_if(is_failed).alias("failures"),
    )
    return add_preceding_totals(
        offsets,
        totals={
            "pages_before": F.col("request_id").isNotNull().cast("int"),
            "rows_before": F.col("line_count"),
            "expected_offset": F.col("page_limit"),
        },
        order=["page_offset"],
        block=F.floor(F.col("page_offset") / OFFSETS_PER_BLOCK),
        keys=["extract_id"],
    )


def _aggregate_progress(pages: DataFrame) -> DataFrame:
    def build_progress(pages_taken, rows_taken, next_offset):
        fields = {
            "pages_taken": pages_taken,
            "rows_taken": rows_taken,
            "next_offset": next_offset,
        }
        return F.struct(
            *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
        )

    offset = F.col("page_offset")
    expected = F.col("expected_offset")
    limit = F.col("page_limit")
    has_page = F.col("request_id").isNotNull()
    is_misaligned = offset != expected
    is_partial = F.col("line_count") < limit
    # The extract's progress if this page is the last one considered.
    progress = F.when(
        is_misaligned,
        build_progress(F.col("pages_before"), F.col("rows_before"), expected),
    ).otherwise(
        build_progress(
            F.col("pages_before") + 1,
            F.col("rows_before") + F.col("line_count"),
            F.when(~is_partial, expected + limit),
        )
    )
    progress_at_first_stop = F.min_by(
        progress, F.when(has_page & (is_misaligned | is_partial), offset)
    )
    progress_at_last_page = F.max_by(progress, F.when(has_page, offset))
    return (
        pages.groupBy("extract_id")
        .agg(
            F.coalesce(
                progress_at_first_stop, progress_at_last_page, build_progress(0, 0, 0)
            ).alias("end"),
            F.sum("failures").alias("failed_requests"),
        )
        .select(
            "extract_id",
            "end.pages_taken",
            "end.rows_taken",
            F.col("end.next_offset").isNull().alias("complete"),
            "end.next_offset",
            "failed_requests",
        )
    )
