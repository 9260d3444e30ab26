"""Data sources that read the two public web services behind the raw page tables.

`indicator_service` reads series (one entity, one indicator) page by page, and
`rate_service` reads daily exchange rates, a calendar year per request. Each
series or year is a partition, so Spark schedules the requests, runs as many at
once as there are cores, and repeats only what a lost executor was reading. Rows
leave a task as the responses come, and have the layout of the saved page
tables, so everything downstream runs unchanged on freshly read pages.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from almanac.sources.fx import clean_rates, fx_flatten
from almanac.tables import materialize, ship_package

# Statuses that are retried, with exponential backoff. Timeouts and dropped
# connections, which have no status, are retried too.
RETRY_STATUSES = (429, 500, 502, 503, 504)

SCAN_SCHEMA = ("request_code string, indicator_code string, page int, per_page int, attempt int, "
               "fetched_at timestamp_ntz, http_status int, body string, error string")

FX_SCAN_SCHEMA = ("request_year int, base_currency string, quote_currency string, attempt int, "
                  "fetched_at timestamp_ntz, http_status int, body string, error string")


@dataclass
class Response:
    status: int | None
    body: str | None
    error: str | None


class HttpTransport:
    """GET over HTTP(S). Without a whole response, the status is None."""

    def get(self, url: str, params: dict, timeout: float) -> Response:
        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        try:
            try:
                with urllib.request.urlopen(full, timeout=timeout) as answer:
                    return Response(answer.status, answer.read().decode("utf-8", "replace"), None)
            except urllib.error.HTTPError as e:
                return Response(e.code, e.read().decode("utf-8", "replace") if e.fp else None, f"HTTP {e.code}")
        except (OSError, http.client.HTTPException) as e:  # timed out, refused or dropped, also midway through a body
            return Response(None, None, f"request failed: {type(e).__name__} {e}".strip())


@dataclass
class RetryPolicy:
    retries: int = 3
    backoff: float = 0.3
    timeout: float = 10.0
    pause: float = 0.05


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _get_with_retries(transport, url: str, params: dict, policy: RetryPolicy) -> Iterator[tuple[int, dt.datetime, Response]]:
    """Every attempt of one request: its number, time and response."""
    for attempt in range(policy.retries + 1):
        if attempt:
            time.sleep(policy.backoff * 2 ** (attempt - 1))
        response = transport.get(url, params, policy.timeout)
        yield attempt, _now(), response
        if response.status is not None and response.status not in RETRY_STATUSES:
            return


def _pages_announced(body: str | None) -> int | None:
    """The page count of a good first page, 1 when absent; None if unusable."""
    try:
        payload = json.loads(body) if body else None
    except ValueError:
        return None
    if not isinstance(payload, list) or len(payload) < 2 or not isinstance(payload[1], list):
        return None
    meta = payload[0] if isinstance(payload[0], dict) else {}
    pages = meta.get("pages")
    return pages if isinstance(pages, int) and not isinstance(pages, bool) else 1


def read_series(transport, base_url: str, entity: str, indicator: str, per_page: int, policy: RetryPolicy) -> Iterator[tuple]:
    """Rows of `SCAN_SCHEMA`, one for every attempt of every page of a series. A
    page that still fails after its retries ends the series; the pages before it
    stay."""
    url = f"{base_url.rstrip('/')}/country/{entity}/indicator/{indicator}"
    page, pages = 1, 1
    while page <= pages:
        if page > 1:
            time.sleep(policy.pause)
        for attempt, at, last in _get_with_retries(transport, url, {"format": "json", "per_page": per_page, "page": page}, policy):
            yield entity, indicator, page, per_page, attempt, at, last.status, last.body, last.error
        announced = _pages_announced(last.body) if last.status == 200 else None
        if announced is None:
            return
        pages = announced if page == 1 else pages
        page += 1


def read_year(transport, base_url: str, year: int, base: str, quote: str, policy: RetryPolicy) -> Iterator[tuple]:
    """Rows of `FX_SCAN_SCHEMA`, one for every attempt to read a year of rates."""
    url = f"{base_url.rstrip('/')}/{year}-01-01..{year}-12-31"
    for attempt, at, last in _get_with_retries(transport, url, {"from": base, "to": quote}, policy):
        yield year, base, quote, attempt, at, last.status, last.body, last.error


@dataclass
class _Request(InputPartition):
    """What one partition reads: a series or a year."""

    wanted: tuple


class _Service(DataSource, DataSourceReader):
    """A reader with a partition for each entry of the JSON list in the option
    `requests`. `transport` can be set by a subclass, to answer otherwise than
    over HTTP. Options: url, retries, backoff, timeout and pause."""

    transport = HttpTransport()
    columns = ""
    defaults = RetryPolicy()

    def __init__(self, options: dict[str, str]) -> None:
        self.options = options
        self.policy = RetryPolicy(**{name: type(value)(options.get(name, value)) for name, value in vars(self.defaults).items()})

    def schema(self) -> str:
        return self.columns

    def reader(self, schema) -> DataSourceReader:
        return self

    def partitions(self) -> list[InputPartition]:
        return [_Request(tuple(x)) for x in json.loads(self.options["requests"])]


class IndicatorService(_Service):
    """Pages of series: `requests` lists pairs of entity and indicator."""

    columns = SCAN_SCHEMA

    @classmethod
    def name(cls) -> str:
        return "indicator_service"

    def read(self, partition: _Request) -> Iterator[tuple]:
        return read_series(self.transport, self.options["url"], *partition.wanted, int(self.options.get("per_page", 1000)), self.policy)


class RateService(_Service):
    """Daily rates: `requests` lists triples of year, base and quote currency."""

    columns = FX_SCAN_SCHEMA
    defaults = RetryPolicy(retries=0, timeout=30.0)

    @classmethod
    def name(cls) -> str:
        return "rate_service"

    def read(self, partition: _Request) -> Iterator[tuple]:
        return read_year(self.transport, self.options["url"], *partition.wanted, self.policy)


def _load(spark: SparkSession, service: type[_Service], url: str, requests: list, options: dict) -> DataFrame:
    ship_package(spark, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.dataSource.register(service)
    return spark.read.format(service.name()).options(url=url, requests=json.dumps(requests), **options).load()


def indicator_scan(requests: DataFrame, url: str, service: type[_Service] = IndicatorService, **options) -> DataFrame:
    """All pages of every series (request_code, indicator_code) in `requests`.

    The codes of the series are the plan of the scan, as the names of files are
    that of a file scan; the pages themselves are only read by tasks.
    """
    series = [list(r) for r in requests.select("request_code", "indicator_code").collect()]
    return _load(requests.sparkSession, service, url, series, options)


def fx_scan(spark: SparkSession, url: str, n_years: int, as_of_year: int, floor_year: int = 1960, base: str = "USD",
            quote: str = "EUR", service: type[_Service] = RateService, **options) -> DataFrame:
    """Daily rates of the `n_years` newest years that have quotes.

    Years are asked for from `as_of_year` down to `floor_year`, in blocks of as
    many as are still missing. So they are read side by side, and no year is
    asked for that a reader going year by year wouldn't need. Years that failed
    or have no quotes are kept as they came. Blocks are saved once read.
    """
    found, year, missing = None, as_of_year, n_years
    while missing > 0 and year >= floor_year:
        block = list(range(year, max(year - missing, floor_year - 1), -1))
        pages = materialize(_load(spark, service, url, [[y, base, quote] for y in block], options), "rate-pages")
        quotes = clean_rates(fx_flatten(pages.withColumn("fx_page_id", F.lit(None).cast("long")), quote))
        missing -= quotes.select("request_year").distinct().count()
        found = pages if found is None else found.union(pages)
        year = block[-1] - 1
    return spark.createDataFrame([], FX_SCAN_SCHEMA) if found is None else found
