"""URL validation and domain extraction.

Spark's ``parse_url`` rejects some real-world URLs, such as those with a space in the
path or an underscore in the host, so the authority is extracted with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from moodtape.functions.columns import ColumnOrName, as_column
from moodtape.functions.text import null_if_empty

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*"


def _authority(url: ColumnOrName) -> Column:
    return regexp_extract(url, f"^(?:{_SCHEME}:)?//([^/?#]*)", 1)


def _has_unmatched_bracket(authority: Column) -> Column:
    return authority.contains("[") != authority.contains("]")


def is_valid_url(url: ColumnOrName) -> Column:
    """Check whether the URL has a scheme (any is accepted) and a well-formed authority."""
    return as_column(url).rlike(f"^{_SCHEME}://[^/?#]") & ~_has_unmatched_bracket(
        _authority(url)
    )


def url_domain(url: ColumnOrName) -> Column:
    """Return the domain, used as the key for a site's strategy and reliability.

    This is the authority with every ``www.`` removed; case, port and username are preserved. It is empty
    if the URL has no authority and ``unknown`` if the authority is malformed.
    """
    authority = _authority(url)
    return when(_has_unmatched_bracket(authority), "unknown").otherwise(
        replace(authority, lit("www."))
    )


def url_site(url: ColumnOrName) -> Column:
    """Return the rate-limiting key: the lowercase domain without username or port."""
    return regexp_replace(url_domain(lower(url)), r"^.*@|:\d*\z", "")


def post_link() -> Column:
    """Return a post's preview card URL, falling back to the post's own URL."""
    return coalesce(null_if_empty("card_url"), "url")
