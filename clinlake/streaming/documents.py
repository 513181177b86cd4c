"""Encounter documents kept current by a streaming job over the table change topics.

Each micro-batch merges its changes into a change-state table (the latest
change of every captured row), rebuilds the documents of the encounters the
batch touches from the last full export overlaid with that state, and commits
the documents that changed.  The first batch builds every document.
Both merges are idempotent, so a batch replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clinlake.plans.change_documents import refresh_batch
from clinlake.sources.tables import Tables
from clinlake.streaming.runner import checkpointed, require_stream


def start_document_refresh(records: DataFrame, tables: Tables, state_path: str, documents_path: str,
                           checkpoint: str, available_now: bool = False,
                           processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Keep the versioned document table at ``documents_path`` current from ``records``."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(tables, batch, state_path, documents_path)

    writer = require_stream(records).writeStream.foreachBatch(refresh)
    return checkpointed(writer, checkpoint, name, available_now, processing_time).start()
