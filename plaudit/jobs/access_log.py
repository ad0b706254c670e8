"""Load web server logs in the combined log format into a typed requests table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.operators.scaling import with_column_computed_once
from plaudit.session import cached, run_in_parallel
from plaudit.sinks.tables import BatchTable

_REQUESTS_SCHEMA = """
    file_id bigint, line_no bigint, client string, requested_at timestamp, method string, target string,
    protocol string, status_code int, body_bytes bigint, referrer string, user_agent string"""

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

_BARE, _QUOTED = '[^ "]++', '"([^"]*+)"'
_TIMESTAMP_PATTERN = (
    rf"(\d\d)/({'|'.join(_MONTHS)})/(?!0000)(\d{{4}}):(\d\d:\d\d:\d\d) ([+-]\d{{4}})"
)
_LOG_LINE_PATTERN = (
    rf'\A *+({_BARE}) {_BARE} {_BARE} \[{_TIMESTAMP_PATTERN}\] "({_BARE}) ({_BARE}) ({_BARE})"'
    rf" (\d{{3}}) (\d{{1,18}}) {_QUOTED} {_QUOTED} *+\z"
)
_LOG_FIELDS = "client day month year clock offset method target protocol status bytes referrer user_agent".split()


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``request`` struct, null unless the whole line matches and has a valid timestamp."""
    line = F.col("line_text")
    # No field contains a double quote, so a single match can extract all fields using it as the delimiter.
    delimited = F.regexp_replace(
        line,
        _LOG_LINE_PATTERN,
        '"'.join(f"${group + 1}" for group in range(len(_LOG_FIELDS))),
    )
    split_df = with_column_computed_once(
        lines, "_parts", F.when(line.rlike(_LOG_LINE_PATTERN), F.split(delimited, '"'))
    )
    fields: dict[str, Column] = {
        name: F.get("_parts", i).alias(name) for i, name in enumerate(_LOG_FIELDS)
    }
    month = F.array_position(F.lit(_MONTHS), fields["month"])
    timestamp_str = F.concat(
        F.concat_ws("-", fields["year"], month, fields["day"]),
        F.lit("T"),
        fields["clock"],
        fields["offset"],
    )
    requested_at = timestamp_str.try_cast("timestamp")
    request = F.struct(
        fields["client"],
        requested_at.alias("requested_at"),
        *(fields[name] for name in ("method", "target", "protocol")),
        fields["status"].cast("int").alias("status_code"),
        fields["bytes"].cast("long").alias("body_bytes"),
        *(fields[name] for name in ("referrer", "user_agent")),
    )
    return split_df.select(
        *lines.columns, F.when(requested_at.isNotNull(), request).alias("request")
    )


class RequestLog:
    """Tables of parsed requests and quarantined malformed lines, both partitioned by log file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.requests = BatchTable(
            spark, f"{path}/requests", _REQUESTS_SCHEMA, ["file_id"]
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", schemas.ACCESS_LOG_LINES, ["file_id"]
        )

    def load(self, lines: DataFrame) -> None:
        """Load complete log files. Reloading a file overwrites its partition in both tables."""
        is_valid = F.col("request").isNotNull()
        parsed = parse_log_lines(lines).withColumn(
            "line_text", F.when(~is_valid, F.col("line_text"))
        )
        with cached(parsed):
            file_flags = parsed.groupBy("file_id").agg(
                F.bool_or(is_valid).alias("some"), F.bool_and(is_valid).alias("all")
            )
            requests = parsed.where(is_valid).select("file_id", "line_no", "request.*")
            writes = [
                partial(
                    self.requests.write,
                    requests,
                    emptied=file_flags.where(~F.col("some")),
                ),
                partial(
                    self.quarantine.write,
                    parsed.where(~is_valid),
                    emptied=file_flags.where(F.col("all")),
                ),
            ]
            run_in_parallel(lines.sparkSession, writes)

    def outcomes(self) -> DataFrame:
        """Return every loaded line with a ``parsed`` flag and, for parsed lines, the request fields."""
        requests = self.requests.read()
        malformed = self.quarantine.read().select(
            "file_id", "line_no", F.lit(False).alias("parsed")
        )
        return malformed.unionByName(
            requests.withColumn("parsed", F.lit(True)), allowMissingColumns=True
        )
