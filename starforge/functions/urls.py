"""URL parsing expressions. Spark's ``parse_url`` is too strict for browser-reported URLs."""

from starforge.functions.text import strip_whitespace

_SCHEME_PATTERN = r"(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+"
_USERINFO_PATTERN = r"(?:[^/?#]*@)?+"
_HOST_PATTERN = (
    rf"^{_SCHEME_PATTERN}{_USERINFO_PATTERN}([^/?#]*?)(?::[0-9]*)?(?:[/?#]|\z)"
)


def extract_host(url: str) -> str:
    """Extract the host, preserving case and subdomains. File URLs and hostless URLs yield null."""
    host = f"regexp_extract({strip_whitespace(url)}, r'{_HOST_PATTERN}', 1)"
    return f"nullif(if(startswith({url}, 'file://'), NULL, {host}), '')"


def strip_path(url: str) -> str:
    """Truncate the URL after its third slash. ``extract_host`` depends only on this prefix."""
    return f"left({url}, length(substring_index({url}, '/', 3)) + 1)"


def strip_query(url: str) -> str:
    """Remove the query string and fragment from a URL."""
    return f"regexp_extract({url}, '^[^?#]*', 0)"


def contains_email(url: str, email: str) -> str:
    """Check whether the URL contains the lowercase email, with a literal or percent-encoded ``@``."""
    return f"contains(replace(lower({url}), '%40', '@'), {email})"
