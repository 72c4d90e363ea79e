"""Map-side deduplication to reduce hot-key skew in stateful streams."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_within_batches(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key within each Arrow batch, choosing the row with the highest ``order_by`` values.

    A stream can't chain an aggregation into another stateful step. Without this, a single task would
    receive every duplicate of a row that a stuck producer keeps resending.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(name, "descending") for name in order_by])
                if order_by
                else batch
            )
            yield sorted_batch.take(
                pc.index_in(pc.unique(sorted_batch[key]), sorted_batch[key])
            )

    return df.mapInArrow(deduplicate, df.schema)
