"""Incrementally update rate series as responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by
from pyspark.sql.streaming import DataStreamWriter

from bondmill.operators.joins import anti_join
from bondmill.operators.pruning import build_range_filter
from bondmill.sources.rate_answers import parse_responses, filter_successful_responses
from bondmill.sources.store import Release, TableStore
from bondmill.streaming.sink import upsert_aggregates, compact_table, write_batches

SERIES = "live_rate_series"
SEEN_RESPONSES = "seen_rate_answers"


def track_rate_series(store: TableStore, answers: DataFrame) -> DataStreamWriter:
    """Upsert each series' values, keeping those from the latest response regardless of arrival order."""
    return write_batches(answers, store, SERIES, _upsert)


def _upsert(release: Release, answers: DataFrame) -> None:
    release.ensure(SEEN_RESPONSES, {"resposta_id": "bigint"})
    dedup_keys = ["resposta_id"]
    seen_ids = release.read(SEEN_RESPONSES).filter(
        build_range_filter(answers, "resposta_id")
    )
    new_responses = anti_join(
        filter_successful_responses(answers).dropDuplicates(dedup_keys),
        seen_ids,
        dedup_keys,
    )
    observations = (
        parse_responses(new_responses)
        .groupBy("serie", "data", "resposta_id")
        .agg(min_by("valor", "element_no").alias("valor"), lit(1).alias("answers"))
    )
    upsert_aggregates(
        release,
        SERIES,
        observations,
        ["serie", "data"],
        valor=max_by("valor", "resposta_id"),
        resposta_id=F.max("resposta_id"),
        answers=F.sum("answers"),
    )
    release.append(SEEN_RESPONSES, new_responses)
    compact_table(release, SEEN_RESPONSES, "resposta_id")
