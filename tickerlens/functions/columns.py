"""Column expressions over whole tables; all run in the JVM with codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site root put before relative article links, and the href prefix that marks them.
DEFAULT_ROOT = "http://markets.example"
DEFAULT_PREFIX = "/news"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def provider_slug(url) -> Column:
    """Last '/'-separated segment of the URL's path, query string and fragment excluded.

    A path ending in '/' gives ''; an unparsable URL gives NULL.
    """
    path = F.try_parse_url(_c(url), F.lit("PATH"))
    return F.substring_index(path, "/", -1)


def cite_date(cite) -> Column:
    """Second '-'-separated piece of a byline with its spaces kept, '' when absent."""
    return F.coalesce(F.split_part(_c(cite), F.lit("-"), F.lit(2)), F.lit(""))


def resolve_link(href, root: str = DEFAULT_ROOT, prefix: str = DEFAULT_PREFIX) -> Column:
    """Put the site root before hrefs that start with ``prefix`` (a plain prefix test)."""
    h = _c(href)
    return F.when(h.startswith(prefix), F.concat(F.lit(root), h)).otherwise(h)


def normalize_org_name(name) -> Column:
    """Matching key of an organisation name: every 'Incorporated' becomes 'Inc'."""
    return F.replace(_c(name), F.lit("Incorporated"), F.lit("Inc"))


# Cut from the first hyphen, with the white space directly before it, to the end.
SHARE_DESCRIPTION_PATTERN = r"(?s)[ \t\n\x0B\f\r]*-.*"


def normalize_security_name(name, cut_pattern: str = SHARE_DESCRIPTION_PATTERN) -> Column:
    """Name used for matching: share description cut off, then 'Incorporated' shortened to 'Inc'."""
    return normalize_org_name(F.regexp_replace(_c(name), cut_pattern, ""))


def is_missing(col) -> Column:
    """A raw securities value is missing when NULL, empty, 'NA' or 'N/A'."""
    c = _c(col)
    return c.isNull() | c.isin("", "NA", "N/A")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """An instant truncated to the start of its UTC hour, whatever the session time zone."""
    micros = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))
