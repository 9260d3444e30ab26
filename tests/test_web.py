"""The web readers against made-up services; nothing is sent over a network."""

import http.client
import io
import json
import os
import re
import tempfile
import urllib.error

import pytest

from almanac.sources import web

QUICK = web.RetryPolicy(backoff=0, pause=0)


def page(number, pages):
    return json.dumps([{"page": number, "pages": pages}, [{"date": "2001", "value": number}]])


class Answers:
    """Gives its responses one after the other."""

    def __init__(self, *responses):
        self.responses = list(responses)

    def get(self, url, params, timeout):
        return self.responses.pop(0)


def attempts(*responses):
    transport = Answers(*responses)
    rows = [(r[2], r[4], r[6]) for r in web.read_series(transport, "https://example.invalid", "AAA", "POP", 50, QUICK)]
    assert not transport.responses
    return rows


def test_pages_are_read_in_turn_and_failures_retried():
    good, busy, none = web.Response(200, page(1, 2), None), web.Response(503, "busy", "HTTP 503"), web.Response(None, None, "timed out")
    assert attempts(busy, none, good, good) == [(1, 0, 503), (1, 1, None), (1, 2, 200), (2, 0, 200)]
    assert attempts(good, none, none, none, none) == [(1, 0, 200), *[(2, i, None) for i in range(4)]]
    assert attempts(web.Response(404, None, "HTTP 404")) == [(1, 0, 404)]
    assert attempts(web.Response(200, "[1", None)) == [(1, 0, 200)]


def test_rows_leave_before_the_next_request():
    transport = Answers(web.Response(200, page(1, 3), None))
    rows = web.read_series(transport, "https://example.invalid", "AAA", "POP", 50, QUICK)
    assert next(rows)[2] == 1  # the transport has no second response to give
    with pytest.raises(IndexError):
        next(rows)


class Body(io.BytesIO):
    status = 200


class Dropped(Body):
    def read(self, *args):
        raise http.client.IncompleteRead(b"[{", 100)


def test_dropped_connections_have_no_status(monkeypatch):
    events = [Dropped(), http.client.RemoteDisconnected("closed"), TimeoutError("timed out"), urllib.error.URLError("refused"),
              urllib.error.HTTPError("u", 500, "busy", None, Dropped()), Body(page(1, 1).encode())]

    def urlopen(url, timeout):
        event = events.pop(0)
        if isinstance(event, Exception):
            raise event
        return event

    monkeypatch.setattr(web.urllib.request, "urlopen", urlopen)
    rows = list(web.read_series(web.HttpTransport(), "https://example.invalid", "AAA", "POP", 50, web.RetryPolicy(9, 0, 1, 0)))
    assert [r[6] for r in rows] == [None] * 5 + [200] and json.loads(rows[-1][7])[0]["pages"] == 1
    assert all("request failed" in r[8] for r in rows[:-1])


def test_each_series_is_a_partition(spark):
    class Service(web.IndicatorService):
        class transport:  # every series has as many pages as its entity has letters
            @staticmethod
            def get(url, params, timeout):
                pages = len(re.search("/country/([^/]+)/", url)[1])
                return web.Response(200, json.dumps([{"pages": pages}, []]), None)

    requests = spark.createDataFrame([("A", "POP"), ("BBB", "POP"), ("BBB", "GDP")], "request_code string, indicator_code string")
    found = web.indicator_scan(requests, "https://example.invalid", Service, pause="0", per_page="7")
    assert found.rdd.getNumPartitions() == 3
    assert sorted((r.request_code, r.indicator_code, r.page, r.per_page) for r in found.collect()) == sorted(
        [("A", "POP", 1, 7), *[("BBB", i, p, 7) for i in ("POP", "GDP") for p in (1, 2, 3)]])


@pytest.mark.parametrize("wanted, asked", [(0, []), (2, [2020, 2018]), (3, [2020, 2016]), (99, [2020, 2010])])
def test_rates_are_asked_for_until_enough_years_have_quotes(spark, wanted, asked):
    log = tempfile.mkdtemp(prefix="almanac-requests-")

    class Service(web.RateService):
        class transport:  # odd years fail or have no quote
            @staticmethod
            def get(url, params, timeout):
                year = int(re.search(r"/(\d{4})-01-01", url)[1])
                tempfile.mkstemp(prefix=f"{year}-", dir=log)
                if year % 2:
                    return web.Response(None, None, "timed out") if year % 4 == 1 else web.Response(200, '{"rates": {}}', None)
                return web.Response(200, json.dumps({"rates": {f"{year}-01-02": {"EUR": 0.9}}}), None)

    found = web.fx_scan(spark, "https://example.invalid", wanted, 2020, 2010, service=Service)
    years = sorted((r.request_year for r in found.collect()), reverse=True)
    assert years == (list(range(asked[0], asked[1] - 1, -1)) if asked else [])
    assert sorted((int(x[:4]) for x in os.listdir(log)), reverse=True) == years  # each was asked for once
