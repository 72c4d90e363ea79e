"""Helpers for running NumPy code on the executors over size-bounded chunks of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.session import distribute_package

# Tasks receive Arrow batches and process them in chunks. A chunk's working arrays take about 20 times its size.
BATCH_BYTES = 6 * 2**20
CHUNK_BYTES = 2 * 2**20
PARTIAL_SUMS_SCHEMA = "part int, amounts binary, number_type string, weight double"

_VALUES_PER_PART = 4096
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def prepare_session(spark: SparkSession) -> None:
    """Distribute the package to the executors and cap the Arrow batch size, unless the session already sets a limit.

    Spark's default suits small rows. With documents, each task would hold several 64 MB copies in off-heap memory.
    """
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns: ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitized_text())


class CorpusSize(NamedTuple):
    """Row count, total text size in bytes, and whether all ids are unique and non-null."""

    rows: int
    text_bytes: int
    ids_differ: bool


def compute_corpus_size(docs: DataFrame) -> CorpusSize:
    """Compute the statistics that operators need to partition a corpus into size-bounded groups."""
    text_bytes = F.zeroifnull(F.sum(F.octet_length(F.col("text").cast("string"))))
    return CorpusSize(
        *docs.agg(
            F.count("*"), text_bytes, F.count_distinct("doc_id") == F.count("*")
        ).first()
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows whose ``text_col`` data exceeds ``chunk_bytes`` by at most one text."""
    for batch in batches:
        lengths = pc.binary_length(batch[text_col]).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (np.cumsum(lengths) - lengths) // chunk_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


def make_batch_builder(schema: StructType | str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can use to convert columns to a record batch matching a Spark schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields the columns of its output batches."""
    prepare_session(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of texts, without a shuffle.

    Returns one row per document, with ``doc_id`` and the columns produced by ``func``.
    """

    def process_chunks(batches):
        return (
            [chunk["doc_id"], *func(chunk["text"])]
            for chunk in iter_chunks(batches, chunk_bytes)
        )

    return map_batches(
        select_id_and_text(docs), process_chunks, f"doc_id bigint, {schema}"
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must choose keys that bound the group size."""
    prepare_session(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(to_record_batch(group)))), schema
    )


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a possibly empty table to a single record batch with contiguous columns."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def encode_partial_sums(values: np.ndarray, weight: float = 1.0) -> Columns:
    """Encode a task's contribution to a vector sum, ``values`` times ``weight``, as ``PARTIAL_SUMS_SCHEMA`` rows.

    The values are shuffled in their original dtype, and only then cast to double and weighted.
    """
    parts = np.split(values, range(_VALUES_PER_PART, len(values), _VALUES_PER_PART))
    dtypes = [values.dtype.str] * len(parts)
    weights = [float(weight)] * len(parts)
    return [np.arange(len(parts)), [part.tobytes() for part in parts], dtypes, weights]


def reduce_partial_sums(partial_sums: DataFrame) -> np.ndarray:
    """Sum the vectors encoded by ``encode_partial_sums``, returning an empty array if there are none.

    Each part is summed within a single task, so the driver collects one vector regardless of the number of inputs.
    """

    def sum_parts(batches):
        totals = {}
        for batch in batches:
            for part, buffer, dtype, weight in zip(
                *batch.to_pydict().values(), strict=True
            ):
                totals[part] = (
                    totals.get(part, 0)
                    + np.frombuffer(buffer, dtype).astype(np.float64) * weight
                )
        yield [list(totals), [total.tobytes() for total in totals.values()]]

    totals = sorted(
        map_batches(
            partial_sums.repartition("part"), sum_parts, "part int, amounts binary"
        ).collect()
    )
    return np.frombuffer(b"".join(buffer for _, buffer in totals))
