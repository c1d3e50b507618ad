"""Built-in lookup functions for :func:`tallyhouse.operators.fetch.fetch_by_key`."""

import asyncio
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping
from typing import Any

from tallyhouse.operators.fetch import CallFailed, FetchPolicy, LookupFn


def make_http_lookup(
    url_template: str, timeout: float = FetchPolicy.timeout
) -> LookupFn:
    """Return an HTTP lookup that fills the URL's ``{placeholders}`` from the request's columns."""

    def download(url: str) -> str:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read().decode(
                    response.headers.get_content_charset("utf-8")
                )
        except urllib.error.HTTPError as error:
            raise CallFailed(f"http_{error.code}") from error
        except urllib.error.URLError as error:
            raise (
                error.reason if isinstance(error.reason, TimeoutError) else error
            ) from None

    async def lookup(request: Mapping[str, Any], attempt: int) -> str:
        params = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in request.items()
        }
        return await asyncio.to_thread(download, url_template.format_map(params))

    return lookup


def make_replay_lookup(timeout: float = FetchPolicy.timeout) -> LookupFn:
    """Return a lookup that replays recorded service responses without waiting for their latency.

    Each request contains ``body`` and ``replies``, a JSON array with the ``status`` and
    ``latency_ms`` of each attempt in order. A response that is missing, incomplete or slower than
    ``timeout`` raises ``TimeoutError``.
    """

    async def lookup(request: Mapping[str, Any], attempt: int) -> str | None:
        responses = json.loads(request["replies"] or "[]")
        response = (responses[attempt - 1] if attempt <= len(responses) else None) or {}
        status = response.get("status")
        latency_ms = response.get("latency_ms")
        if status is None or latency_ms is None or latency_ms > timeout * 1000:
            raise TimeoutError
        if not 200 <= status <= 299:
            raise CallFailed(f"http_{status}")
        return request["body"]

    return lookup
