"""Per-platform site settings: host, site type and the page kinds each platform produces.

Jobs take a ``sites`` mapping so that another deployment can pass its own
hosts; the defaults describe the two captured sites.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Site:
    platform: str
    host: str                      # scheme and host, no trailing slash
    service_type: str              # 'forum' or 'market'
    page_kinds: tuple[str, ...] = field(default_factory=tuple)
    lang: str = "en_us"
    net_type: str = "tor"


FORUM = Site("talkhub", "https://talkhub.example.com", "forum",
             ("home", "board", "topic_list", "thread", "profile"))
MARKET = Site("bazaar", "https://bazaar.example.com", "market",
              ("market_home", "market_list", "goods", "feedback"))

DEFAULT_SITES: dict[str, Site] = {FORUM.platform: FORUM, MARKET.platform: MARKET}


def host_for(platform_col: Column, sites: dict[str, Site] | None = None) -> Column:
    """The site host of each row's platform (NULL for an unknown platform)."""
    sites = sites or DEFAULT_SITES
    expr = None
    for s in sites.values():
        expr = F.when(platform_col == s.platform, F.lit(s.host)) if expr is None else \
            expr.when(platform_col == s.platform, F.lit(s.host))
    return expr


def is_forum(platform_col: Column, sites: dict[str, Site] | None = None) -> Column:
    sites = sites or DEFAULT_SITES
    forums = [s.platform for s in sites.values() if s.service_type == "forum"]
    return platform_col.isin(forums)
