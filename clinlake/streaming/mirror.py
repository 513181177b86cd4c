"""Mirrors of captured tables kept current by a streaming job.

Each micro-batch of change records adds its latest change per key to the
mirror's versioned table (``sources.versioned``) inside ``foreachBatch``, in
one commit.  Readers keep the change with the highest offset, so the batch
that was in flight when a job stopped can be replayed from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clinlake.plans.mirrors import MirrorSpec, upsert_batch
from clinlake.streaming.runner import checkpointed, require_stream


def start_mirror(records: DataFrame, spec: MirrorSpec, table_path: str, checkpoint: str,
                 available_now: bool = False, processing_time: str | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Upsert and delete into the mirror table at ``table_path`` once per micro-batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, table_path, spec)

    writer = require_stream(records).writeStream.foreachBatch(merge)
    return checkpointed(writer, checkpoint, name, available_now, processing_time).start()
