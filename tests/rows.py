"""Builders for small input tables. All comments, IDs and addresses are synthetic test data."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.sources.archive import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 3, 25, tzinfo=timezone.utc)

# Precomputed hash buckets for a few tokens.
TOKEN_BUCKETS = {
    "": 52572,
    "a": 41571,
    "bello": 6023,
    "brutto": 62562,
    "ciao": 39246,
    "perché": 17578,
}


def at(minutes=0, **kwargs):
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(minutes=minutes, **kwargs)


def plain(time):
    """Drop the time zone to match the naive timestamps in result rows."""
    return time.replace(tzinfo=None)


def arrow(records, schema):
    """Build an Arrow table from dicts or tuples. Fields missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def make_df(spark, records, schema):
    """Build a DataFrame via :func:`arrow`. ``schema`` is a DDL string or the name of an archive table."""
    return spark.createDataFrame(arrow(records, schema))


def write_parquet_file(directory, name, records, schema):
    """Write the records to a single Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(records, schema), directory / f"{name}.parquet")


def write_archive(directory, **tables):
    """Write an archive with the given tables and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_file(directory, name, tables.get(name, []), name)
    return str(directory)


def chart(
    chart_id,
    video_ids,
    region="IT",
    time=BASE_TIME,
    run=1,
    error=None,
    title="Titolo {}",
):
    entries = video_ids and [
        {"id": video, "snippet": {"title": title and title.format(video)}}
        for video in video_ids
    ]
    return dict(
        chart_id=chart_id,
        run_id=run,
        region_code=region,
        fetched_at=time,
        entries=entries,
        error_body=error,
    )


def make_thread_response(
    response_id, chart_id, video, texts, time=BASE_TIME, error=None
):
    threads = texts and [
        {
            "snippet": {
                "top_level_comment": {
                    "snippet": {
                        "published_at": "2024-03-24T10:00:00Z",
                        "text_display": text,
                    }
                }
            }
        }
        for text in texts
    ]
    metadata = dict(
        response_id=response_id, chart_id=chart_id, video_id=video, fetched_at=time
    )
    return dict(metadata, threads=threads, error_body=error)


def make_comment_json(
    video="v1", comment="bello", created_at="2024-03-25T00:00:00Z", **extra_fields
):
    return json.dumps(
        {
            "videoId": video,
            "videoTitle": "Titolo",
            "created_at": created_at,
            "comment": comment,
            **extra_fields,
        }
    )


def request(request_id, body, method="POST", time=BASE_TIME):
    return dict(
        request_id=request_id, received_at=time, http={"method": method}, body=body
    )


def record(offset, value, partition=0, topic="comments", time=BASE_TIME):
    encoded = value.encode() if isinstance(value, str) else value
    position = dict(topic=topic, partition_no=partition, record_offset=offset)
    return dict(position, appended_at=time, timestamp_type=0, record_value=encoded)


def scored(
    result_id,
    video="v1",
    prediction=1,
    batch=0,
    time=BASE_TIME,
    comment="bello",
    title="Titolo",
):
    return (result_id, batch, time, video, title, comment, float(prediction))
