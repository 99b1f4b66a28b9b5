"""Page fetchers, one per scraping strategy. These functions run on the executors.

A fetcher returns the site's response, including error pages, and raises if there is no response.
"""

import time
from collections.abc import Callable, Mapping
from email.utils import mktime_tz, parsedate_tz
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from moodtape.settings import STRATEGIES

TIMEOUT_S = 30
RENDER_WAIT_S = 5
HEADERS = {
    "User-Agent": "moodtape/0.1",
    "Accept": "text/html, */*;q=0.5",
    "Accept-Language": "en",
}


class Response(NamedTuple):
    """An HTTP response. Strategies without access to the status report 200 if they got a page and None otherwise."""

    status: int | None
    body: str | None
    retry_after_s: float = 0.0


Fetcher = Callable[[str], Response]


def to_request_url(url: str) -> str:
    """Percent-encode a URL and drop its fragment. URLs are untrusted, so only HTTP(S) schemes are allowed."""
    parts = urlsplit(url)
    if parts.scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    path, query = (
        quote(part, safe="%/:?@!$&'()*+,;=") for part in (parts.path, parts.query)
    )
    return parts._replace(path=path, query=query, fragment="").geturl()


def retry_after_s(header: str | None) -> float:
    """Parse a ``Retry-After`` header (seconds or HTTP date) into a delay in seconds; 0 if missing or invalid."""
    if header and header.strip().isdecimal():
        return float(header)
    date = parsedate_tz(header)
    return max(0.0, mktime_tz(date) - time.time()) if date and date[0] < 10_000 else 0.0


def fetch_plain(url: str) -> Response:
    """Fetch a page with a plain HTTP GET, following redirects."""
    try:
        response = urlopen(
            Request(to_request_url(url), headers=HEADERS), timeout=TIMEOUT_S
        )
    except HTTPError as error_response:
        response = error_response
    with response:
        content = response.read()
    try:
        body = content.decode(response.headers.get_content_charset("utf-8"), "replace")
    except LookupError:
        body = content.decode("utf-8", "replace")
    return Response(
        response.status, body, retry_after_s(response.headers["Retry-After"])
    )


def fetch_by_crawler(url: str) -> Response:
    """Fetch a page with the optional ``trafilatura`` package, which handles more site-specific quirks."""
    import trafilatura

    page = trafilatura.fetch_url(to_request_url(url))
    return Response(200 if page else None, page)


def fetch_rendered(url: str) -> Response:
    """Fetch a page and run its scripts in a headless browser. Requires the optional ``selenium`` package."""
    from selenium.webdriver import Chrome, ChromeOptions

    options = ChromeOptions()
    options.add_argument("--headless=new")
    options.timeouts = {"pageLoad": TIMEOUT_S * 1000}
    with Chrome(options) as browser:
        browser.get(to_request_url(url))
        time.sleep(RENDER_WAIT_S)
        return Response(200, browser.page_source)


FETCHERS: Mapping[str, Fetcher] = dict(
    zip(STRATEGIES, (fetch_plain, fetch_by_crawler, fetch_rendered))
)
