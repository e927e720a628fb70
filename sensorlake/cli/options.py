"""CLI option definitions shared by all jobs. Options without a default are required."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta
from urllib.parse import parse_qsl

from sensorlake.functions.times import as_utc
from sensorlake.plans.archive import RETENTION_DAYS
from sensorlake.plans.dashboards import DASHBOARDS
from sensorlake.queries import named_queries
from sensorlake.rules import FIVE_MINUTES, REPORTING_SECONDS, Period
from sensorlake.sources.connectors import Connector
from sensorlake.sources.topics import FolderTopic, KafkaTopic, Topic
from sensorlake.streaming.watermark import GUARDED_WATERMARK

_TIME_FORMAT_HELP = (
    "an ISO time, in UTC unless it has a zone, or 'now' or 'now-<hours>h'"
)


def moment(text: str) -> datetime:
    if relative_match := re.fullmatch(r"now(?:-(\d+)h)?", text):
        return datetime.now(UTC) - timedelta(hours=int(relative_match[1] or 0))
    return as_utc(datetime.fromisoformat(text))


def period(text: str) -> Period:
    seconds, _, expected_count = text.partition("/")
    return Period(
        int(seconds),
        int(expected_count) if expected_count else int(seconds) // REPORTING_SECONDS,
    )


def topic(text: str) -> Topic:
    address, _, query = text.partition("?")
    options = dict(parse_qsl(query))
    if kafka_match := re.fullmatch(r"kafka://([^/]+)/(.+)", address):
        return KafkaTopic(servers=kafka_match[1], name=kafka_match[2], options=options)
    return FolderTopic(address, options)


def connector(text: str) -> Connector:
    data_source, _, query = text.partition("?")
    return Connector(data_source, dict(parse_qsl(query)))


def limit(text: str) -> int | None:
    return None if text == "none" else int(text)


OPTIONS = {
    "name": {
        "help": "a query from the job 'list'",
        "choices": sorted(named_queries()),
        "metavar": "NAME",
    },
    "tables": {"help": "folder of input tables"},
    "lake": {"help": "folder of the raw archive and the other stored tables"},
    "topic": {
        "help": "a folder or kafka://<servers>/<topic>, with any source options after a '?'",
        "type": topic,
    },
    "files": {"help": "folder of input files"},
    "table": {"help": "path of a stored table"},
    "output": {"help": "a new folder for the result"},
    "quarantine": {"help": "stored table for what is set aside"},
    "report": {"help": "stored table for the counts of missing values"},
    "as_of": {
        "help": f"the current time: {_TIME_FORMAT_HELP}",
        "type": moment,
        "default": "now",
    },
    "since": {
        "help": f"from when on to work, by default from the start: {_TIME_FORMAT_HELP}",
        "type": moment,
        "default": None,
    },
    "until": {
        "help": f"leave what is later to the live service: {_TIME_FORMAT_HELP}",
        "type": moment,
        "default": "now-1h",
    },
    "cutoff": {
        "help": f"models learn from the hours before it: {_TIME_FORMAT_HELP}",
        "type": moment,
        "default": "now-168h",
    },
    "days": {"help": "days to keep", "type": int, "default": RETENTION_DAYS},
    "minutes": {"help": "length of the range", "type": int, "default": 60},
    "station": {
        "help": "station of files whose path names none",
        "type": int,
        "default": 0,
    },
    "interval": {
        "help": "seconds between batches; without it, stop when all is read",
        "type": int,
        "default": None,
    },
    "lateness": {
        "help": "seconds that a window stays open after its end",
        "type": int,
        "default": GUARDED_WATERMARK.lateness_seconds,
    },
    "max_lead": {
        "help": "seconds that a clock may run ahead and still be scored, or 'none'",
        "type": limit,
        "default": GUARDED_WATERMARK.max_lead_seconds,
    },
    "documents": {
        "help": "a document store for the archive and the indices: <format>?<options>, such as json?path=/data/docs",
        "type": connector,
        "default": None,
    },
    "pattern": {
        "help": "names of the files to read, in any case; by default *.json or *.csv",
        "default": None,
    },
    "clock": {
        "help": "what gets send times of its own",
        "choices": ("station", "file"),
        "default": "station",
    },
    "board": {"help": "the dashboard", "choices": list(DASHBOARDS)},
    "topics": {"help": "topics to show, by default all", "nargs": "+", "default": None},
    "instances": {
        "help": "instances to show, by default all",
        "nargs": "+",
        "default": None,
    },
    "grace": {
        "help": "seconds for which readers may still use a replaced folder",
        "type": int,
        "default": 86_400,
    },
    "free_space": {
        "help": "remove what this run wrote and then replaced",
        "action": "store_true",
        "default": False,
    },
    "period": {
        "help": "averaging period, as <seconds>[/<expected values>]",
        "type": period,
        "default": FIVE_MINUTES,
    },
    "rules": {
        "help": "folder with measure_rules and aqi_bands, to replace the standard rules",
        "default": None,
    },
}
