"""Deduplicate messages from a source with at-least-once delivery."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from vectormill.batches import BatchStream


def deduplicate_messages(stream_df: DataFrame) -> DataFrame:
    """Keep the first row for each `msg_id`, regardless of how late duplicates arrive.

    This shuffles the rows, so select only the required columns first.
    """
    # Streaming dropDuplicates has no map-side aggregation. Deduplicate each Arrow batch first so
    # that a heavily duplicated message does not skew the shuffle toward a single task.
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        ["msg_id"]
    )


def _deduplicate_batches(batches: BatchStream) -> BatchStream:
    for batch in batches:
        yield batch.take(np.unique(batch["msg_id"].to_numpy(), return_index=True)[1])
