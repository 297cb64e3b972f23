"""Column expressions for parsing URLs and extracting page aliases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)([^#]*)"
_AROUND_PATH = r"(?s)^([^?#]*?://[^/?#]*)([^?#]*)(.*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Query parameters used only for tracking, and subdomains that mirror a site's pages.
_TRACKING_PARAMETERS = ("utm_[a-z]+", "gclid", "fbclid", "ref")
_MIRROR_LABELS = ("www", "m")

_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link\b[^<>]*?\srel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\b[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _part(url, 2)


def normalise_url(url: Column) -> Column:
    """Reduce a URL to the host, path and query that identify its resource. Return null if it has no host."""
    return F.when(host(url) != "", F.concat(host(url), path(url), _part(url, 3)))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL. Return null if it is empty or only a fragment."""
    origin, page_url = (
        F.regexp_extract(base, pattern, 0)
        for pattern in (r"^[^?#]*?://[^/?#]*", r"^[^?#]*")
    )
    directory_url = F.concat(
        origin, F.regexp_replace(path(base), r"/[^/]*\z", ""), F.lit("/")
    )
    absolute_url = (
        F.when(reference.rlike(r"^(#|\z)"), None)
        .when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base, "//", 1), reference),
        )
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.startswith("?"), F.concat(page_url, reference))
        .otherwise(F.concat(directory_url, reference))
    )
    # Wrap the URL in an array so that it is evaluated once, however often the function references it.
    return F.transform(F.array(absolute_url), _remove_dot_segments)[0]


def extract_page_aliases(
    pages: DataFrame, include_conventional: bool = True
) -> DataFrame:
    """Return (url, target) rows for the canonical link and the meta refresh redirect in each page's html.

    With ``include_conventional``, also link each page to its conventional redirect target: the same URL without a
    mirror subdomain, tracking parameters or a trailing slash. Tags inside comments and scripts are ignored.
    """
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    cleaned_html = F.when(
        html.rlike("(?i)<link|http-equiv"), F.regexp_replace(html, _INERT_MARKUP, "")
    )
    references = [
        F.regexp_extract(
            F.regexp_extract(cleaned_html, _CANONICAL_TAG, 0),
            r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)""",
            1,
        ),
        F.regexp_extract(
            F.regexp_extract(cleaned_html, _REFRESH_TAG, 0),
            r"""(?i)\burl\s*=\s*["']?([^"'\s>]*)""",
            1,
        ),
        *([_conventional_form(url)] if include_conventional else []),
    ]
    page_references = pages.select(
        url.alias("url"), F.explode(F.array(*references)).alias("reference")
    )
    target = resolve_url(
        F.col("url"), F.replace("reference", F.lit("&amp;"), F.lit("&"))
    )
    return page_references.filter("reference != '' AND reference != url").select(
        "url", target.alias("target")
    )


def _remove_dot_segments(url: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of the URL's path as in RFC 3986, never going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, segment)
        return (
            F.when(segment == "/.", acc).when(segment == "/..", parent).otherwise(child)
        )

    origin, url_path, suffix = (
        F.regexp_extract(url, _AROUND_PATH, group_index) for group_index in (1, 2, 3)
    )
    segments = F.regexp_extract_all(
        F.regexp_replace(url_path, r"(/\.\.?)\z", "$1/"), F.lit("/[^/]*"), 0
    )
    return F.when(
        url_path.contains("/."),
        F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), suffix),
    ).otherwise(url)


def _conventional_form(url: Column) -> Column:
    for pattern, replacement in (
        (r"(?s)#.*", ""),
        (rf"(?i)^([^?#]*?://)(?:{'|'.join(_MIRROR_LABELS)})\.(?=[^/?.]+\.)", "$1"),
        (rf"(?<=[?&])(?:{'|'.join(_TRACKING_PARAMETERS)})=[^&]*&?", ""),
        (r"[?&]\z", ""),
        (r"^([^?]*?://[^/?]*/[^?]+)/(?=\?|\z)", "$1"),
    ):
        url = F.regexp_replace(url, pattern, replacement)
    return url


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _AFTER_SCHEME, group_index
    )
