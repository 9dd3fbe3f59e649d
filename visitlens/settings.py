"""Site settings shared by every operator.

The log layout, the site's domain, the content page types and the local zone
are parameters, so the same operators serve another site or another log
format without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    """Where the site lives and how its access-log lines are laid out."""

    # Domain whose pages are analysed; page hosts are `www.` and `m.`.
    domain: str = "example.com"
    # Zone in which visits are rendered as local wall-clock time.
    zone: str = "+08:00"
    # Content page types that make a log line a visit.
    content_types: tuple[str, ...] = ("video", "article", "code", "learn")
    # Lesson types that the catalog reports count.
    lesson_types: tuple[str, ...] = ("video", "code")
    # Token positions in a line split on single spaces.
    ip_token: int = 0
    time_tokens: tuple[int, int] = (3, 4)
    status_token: int = 8
    traffic_token: int = 9
    url_token: int = 11
    # Lines with fewer tokens than this are rejected as short.
    min_tokens: int = 12

    @property
    def cms_prefix(self) -> str:
        """Fixed page prefix read by the day-keyed visit table."""
        return f"http://www.{self.domain}/"

    @property
    def content_markers(self) -> tuple[str, ...]:
        """Substrings whose presence makes a page URL a content page."""
        return tuple(f"{self.domain}/{t}/" for t in self.content_types)

    @property
    def mobile_prefixes(self) -> tuple[str, ...]:
        return (f"http://m.{self.domain}/", f"https://m.{self.domain}/")

    @property
    def split_limit(self) -> int:
        """Split limit that keeps every token read plus one tail piece.

        Limiting the split avoids cutting long user agents into pieces that
        are never read, while still telling short lines from full ones.
        """
        last = max(self.ip_token, *self.time_tokens, self.traffic_token, self.url_token)
        return max(last + 2, self.min_tokens + 1)


SITE = Site()
