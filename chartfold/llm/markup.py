"""Column expressions that extract a web page's text, language and host. Nulls propagate."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# HTML comments, scripts, styles and site-wide boilerplate elements, which may be unclosed.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)[\s>].*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w++;"
# The lang attribute of the root element, and the content-language meta tag.
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)


def visible_text(html: Column) -> Column:
    """Return the page text with markup, entities, scripts, navigation and footers removed."""
    return regexp_replace(html, f"{_BOILERPLATE_PATTERN}|{_TAG_OR_ENTITY_PATTERN}", " ")


def declared_language(html: Column) -> Column:
    """Return the declared language code, lowercased and without its region, or null if absent."""
    return lower(
        coalesce(
            *(
                _extract_first_group(html, pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            )
        )
    )


def host_of(url: Column) -> Column:
    """Return the lowercase hostname without user info or port, or null if absent."""
    return _extract_first_group(lower(url), _HOST_PATTERN)


def _extract_first_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
