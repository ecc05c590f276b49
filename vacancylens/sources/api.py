"""Sources of search result pages.

A page source is any picklable callable that takes a ``PageRequest`` and returns the response body, or None on failure.
"""

import http.client
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from vacancylens.sources.page_store import PageStore

logger = logging.getLogger(__name__)


class PageRequest(NamedTuple):
    """A request for one page of search results, with its file name in the landing folder."""

    country: str
    phrase: str
    page: int
    page_size: int
    file_name: str


PageSource = Callable[[PageRequest], bytes | None]


@dataclass(frozen=True)
class MirrorSource:
    """Serves pages from another folder of page files, such as a partner's copy or an earlier collection."""

    store: PageStore

    def __call__(self, request: PageRequest) -> bytes | None:
        return self.store.read(request.file_name)


@dataclass(frozen=True)
class HttpSource:
    """Fetches pages from a paginated search API.

    ``url_template`` may use the fields of ``PageRequest``, as in
    ``https://jobs.example/{country}/search/{page}?what={phrase}&results_per_page={page_size}``. ``parameters`` are
    added to every query string; use them for API keys. Each task sleeps after every request, so the number of tasks
    determines the overall request rate.
    """

    url_template: str
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    pause_seconds: float = 2.5
    retry_waits_seconds: tuple[float, ...] = (5, 10)

    def __call__(self, request: PageRequest) -> bytes | None:
        retry_delays = iter(self.retry_waits_seconds)
        while True:
            try:
                return self._get(self.url(request))
            except (OSError, http.client.HTTPException) as error:
                delay = next(retry_delays, None)
                if delay is None or not _is_retryable(error):
                    logger.warning(
                        "gave up on %s: %s",
                        request.file_name,
                        getattr(error, "code", type(error).__name__),
                    )
                    return None
                time.sleep(delay)

    def url(self, request: PageRequest) -> str:
        """Build the URL for a page request."""
        encoded = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in request._asdict().items()
        }
        parts = urllib.parse.urlsplit(self.url_template.format(**encoded))
        query = "&".join(
            filter(None, [parts.query, urllib.parse.urlencode(self.parameters)])
        )
        return parts._replace(query=query).geturl()

    def _get(self, url: str) -> bytes:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.read()
        finally:
            time.sleep(self.pause_seconds)


def _is_retryable(error: Exception) -> bool:
    """Return True for network errors, throttling (429) and server errors (5xx), and False for other HTTP errors."""
    return (
        not isinstance(error, urllib.error.HTTPError)
        or error.code == 429
        or error.code >= 500
    )
