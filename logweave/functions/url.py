"""URL expressions: the host of an absolute URL and its site domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import col_of

# An absolute URL scheme://[userinfo@]host[:port][path][?query][#fragment]
# made only of printable ASCII other than space and " < > \ ^ ` { | }.
# The host must be ASCII letters, digits, '-' and '.'.  Group 1 is the host.
_ALLOWED = r"!#-;=?-\[\]_a-z~"
_ALLOWED_USERINFO = r"!$-.0-;=A-\[\]_a-z~"
ABSOLUTE_URL_PATTERN = (
    r"^[A-Za-z][A-Za-z0-9+.\-]*://"
    r"(?:[" + _ALLOWED_USERINFO + r"]*@)?"
    r"([A-Za-z0-9.\-]+)"
    r"(?::[0-9]*)?"
    r"(?:[/?#][" + _ALLOWED + r"]*)?\z"
)


def url_host(url: Column | str) -> Column:
    """Host of a well-formed absolute URL, case kept; NULL when the URL is rejected."""
    host = F.regexp_extract(col_of(url), ABSOLUTE_URL_PATTERN, 1)
    return F.when(host != "", host)


def site_domain(url: Column | str) -> Column:
    """URL host with one leading lower-case ``www.`` removed ('WWW.' stays)."""
    return F.regexp_replace(url_host(url), r"^www\.", "")
