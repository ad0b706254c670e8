"""Streaming enrichment of inbound messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plaudit.operators.enrich import enrich
from plaudit.operators.geo import IpLocator
from plaudit.operators.lexicon import SentimentLexicon
from plaudit.sinks.segments import SegmentStore
from plaudit.streaming import runner


def start_enrichment(
    messages: DataFrame,
    words: SentimentLexicon,
    locator: IpLocator,
    output: SegmentStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each message with lexicon-based sentiment and sender geolocation, and append it to ``output``."""
    return runner.start(
        messages,
        lambda batch_df, batch: output.append(
            enrich(batch_df, words, locator), batch.label
        ),
        checkpoint,
        every,
    )
