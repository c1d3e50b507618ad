"""Tests for the HTTP lookup, using local files and mocked errors."""

import asyncio
from urllib.error import HTTPError, URLError

import pytest

from tallyhouse.operators.fetch import CallFailed, FetchPolicy, fetch_by_key
from tallyhouse.sources.lookups import make_http_lookup


def test_fetches_records_from_url_template(table, tmp_path):
    (tmp_path / "a b#.json").write_text('"봄"', encoding="utf-8")
    lookup = make_http_lookup(tmp_path.as_uri() + "/{name}.json")
    requests_df = table("name string", [("a b#",), ("absent",)])
    results_df = fetch_by_key(requests_df, "name", lookup, FetchPolicy(retry_waits=()))
    assert dict(results_df.select("name", "body").collect()) == {
        "a b#": '"봄"',
        "absent": None,
    }


@pytest.mark.parametrize(
    "raised, expected, message",
    [
        (HTTPError("", 503, "Busy", {}, None), CallFailed, "http_503"),
        (URLError(TimeoutError("connecting")), TimeoutError, "connecting"),
        (URLError("no such host"), URLError, "no such host"),
    ],
)
def test_failures_map_to_distinct_exception_types(
    monkeypatch, raised, expected, message
):
    def failing_urlopen(url, timeout):
        raise raised

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    with pytest.raises(expected, match=message):
        asyncio.run(make_http_lookup("https://shop.example/{id}")({"id": 1}, 1))
