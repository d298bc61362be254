"""HTTP transport that sends POST requests over keep-alive connections."""

from __future__ import annotations

import ssl
import threading
import time
from collections.abc import Callable
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPConnection, HTTPSConnection
from typing import NamedTuple
from urllib.parse import urlsplit
from urllib.request import Request, getproxies, proxy_bypass


class HttpReply(NamedTuple):
    """A response's status, body and ``Retry-After`` header."""

    status: int
    body: bytes
    retry_after: str | None = None

    def wait_seconds(self) -> float:
        """Return the ``Retry-After`` delay in seconds; the header holds seconds or an HTTP date."""
        header_value = (self.retry_after or "").strip()
        if header_value.isdecimal():
            return float(header_value)
        retry_at = parsedate_tz(header_value)
        return max(mktime_tz(retry_at) - time.time(), 0.0) if retry_at else 0.0


# A transport sends a request, with a timeout and TLS settings, and returns an HttpReply's fields.
Transport = Callable[[Request, float, ssl.SSLContext], tuple]


class KeepAliveTransport:
    """Reuses one connection per thread to a single service; honours proxy environment variables."""

    def __init__(self) -> None:
        self._idle = threading.local()

    def __call__(
        self, request: Request, timeout: float, ssl_context: ssl.SSLContext
    ) -> HttpReply:
        if idle_connection := vars(self._idle).pop("connection", None):
            try:
                return self._post(idle_connection, request)
            except (ConnectionError, ssl.SSLEOFError):
                # The server may close an idle connection at any time; this is not a failed attempt.
                pass
        return self._post(_open_connection(request, timeout, ssl_context), request)

    def _post(self, connection: HTTPConnection, request: Request) -> HttpReply:
        try:
            connection.request(
                "POST", request.selector, request.data, dict(request.header_items())
            )
            response = connection.getresponse()
            reply = HttpReply(
                response.status, response.read(), response.getheader("Retry-After")
            )
        except Exception:
            connection.close()
            raise
        self._idle.connection = connection
        return reply


def _open_connection(
    request: Request, timeout: float, ssl_context: ssl.SSLContext
) -> HTTPConnection:
    proxy = None if proxy_bypass(request.host) else getproxies().get(request.type)
    connect_host = (urlsplit(proxy).netloc or proxy) if proxy else request.host
    if request.type == "https":
        connection = HTTPSConnection(connect_host, timeout=timeout, context=ssl_context)
    else:
        connection = HTTPConnection(connect_host, timeout=timeout)
    if proxy:
        connection.set_tunnel(request.host)
    return connection
