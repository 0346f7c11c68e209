"""Tests for pagination of live and recorded API responses. All services and responses are fake."""

import json
from urllib.parse import parse_qs, urlsplit

from tests.samples import START_TIME
from tests.support import collect_tuples, write_tables
from vereda.extract import responses
from vereda.operators.frames import create_literal_df
from vereda.sources.paging import resolve_requests
from vereda.sources.services import default_fetches, fetch_responses, http_get

FETCH_SCHEMA = "fetch_id bigint, api string, request_key string, request_name string"


def make_fake_transport():
    """Return a fake HTTP transport whose behaviour depends on the request key (the ``coo`` query parameter)."""

    def transport(url):
        query = parse_qs(urlsplit(url).query)
        request_key = query["coo"][0]
        page = int(query["page"][0])
        if request_key == "DOWN" or (request_key, page) == ("FLAKY", 2):
            raise ConnectionError
        if request_key == "BUSY":
            return 503, "<html>Back soon</html>"
        items = (
            []
            if (request_key, page) == ("SHORT", 2)
            else [{"year": 2014 + page, "total": page}]
        )
        return 200, json.dumps(
            {"maxPages": 99 if request_key == "ENDLESS" else 3, "items": items}
        )

    return transport


def test_live_pagination_handles_each_stop_condition(spark):
    request_keys = ["A & B", "SHORT", "ENDLESS", "FLAKY", "BUSY", "DOWN"]
    fetches_df = create_literal_df(
        spark,
        [
            (fetch_id, "demographics", request_key)
            for fetch_id, request_key in enumerate(request_keys)
        ],
        FETCH_SCHEMA,
    )
    responses_df = fetch_responses(fetches_df, make_fake_transport(), max_pages=4)
    requests_df = resolve_requests(responses_df, max_pages=4)
    assert responses_df.count() == requests_df.count() == 13
    assert collect_tuples(
        requests_df.filter("outcome <> 'more'"), "request_key", "page", "outcome"
    ) == [
        ("A & B", 3, "last"),
        ("BUSY", 1, "http_error"),
        ("DOWN", 1, "http_error"),
        ("ENDLESS", 4, "limit"),
        ("FLAKY", 2, "http_error"),
        ("SHORT", 2, "empty"),
    ]


def test_default_transport_reads_urls_and_tolerates_failures(spark, tmp_path):
    (tmp_path / "MX.json").write_text('[{"name": {"common": "México"}}]', "utf-8")
    responses_df = fetch_responses(
        default_fetches(spark),
        http_get,
        {"country": f"{tmp_path.as_uri()}/{{key}}.json"},
    )
    assert responses_df.count() == 20
    assert collect_tuples(
        responses_df.dropna(subset="body"), "request_key", "body"
    ) == [("MX", '[{"name": {"common": "México"}}]')]


def write_recorded_responses(directory, api, *fetches):
    """Write input tables with recorded API responses. Each fetch is a sequence of response bodies, one per page."""
    rows = [
        (100 * fetch_id + page, fetch_id, api, "PE", None, page, 200, body, START_TIME)
        for fetch_id, bodies in enumerate(fetches)
        for page, body in enumerate(bodies, 1)
    ]
    return write_tables(directory, api_responses=rows)
