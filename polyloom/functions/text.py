"""Pattern matching, templating and typed parsing for string columns."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

from polyloom.functions.columns import ColumnOrName, as_column, null_as_false

# Accepted email address format.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
# Anchor each match to the end of the previous match or the start of a word to keep the search linear.
_EMAIL_SEARCH = r"(?:\G|(?<![a-zA-Z0-9._%+-]))" + EMAIL_PATTERN

_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_ISO_UTC_TIME = _ISO_DATE + r"T\d{2}:\d{2}:\d{2}Z"
_GLOB_PART = re.compile(r"\[(!?)(\]?[^\]]*)\]|.", re.DOTALL)
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the regex matches the entire string, including any trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def glob_to_regex(glob: str) -> str:
    """Convert a glob with `*`, `?`, `[abc]` and `[!abc]` to a regex. `*` also matches slashes and newlines."""

    def translate(match: re.Match) -> str:
        negation, char_class = match.groups()
        if char_class:
            return (
                "["
                + ("^" if negation else "")
                + re.sub(r"([\\\[\]^&])", r"\\\1", char_class)
                + "]"
            )
        return {"*": ".*", "?": "."}.get(match[0], re.escape(match[0]))

    return "(?s)" + _GLOB_PART.sub(translate, glob)


def matches_glob(text: ColumnOrName, glob: str) -> Column:
    """Return true if the entire string matches the glob (case-sensitive)."""
    return is_full_match(text, glob_to_regex(glob))


def is_selected(
    name: ColumnOrName, include: str | None = None, exclude: str | None = None
) -> Column:
    """Return true if the name passes the glob filters. `exclude` takes precedence over `include`."""
    included = matches_glob(name, include) if include else F.lit(True)
    return included & ~matches_glob(name, exclude) if exclude else included


def is_email(text: ColumnOrName) -> Column:
    """Return true if the entire string is a single email address; false for null."""
    return null_as_false(is_full_match(text, EMAIL_PATTERN))


def extract_email_address(text: ColumnOrName) -> Column:
    """Extract the address from `Name <address>`, falling back to the input, and trim surrounding spaces."""
    bracketed = F.get(F.regexp_extract_all(text, F.lit("<([^>]*)>"), 1), 0)
    return F.trim(F.coalesce(bracketed, text))


def find_emails(text: ColumnOrName) -> Column:
    """Extract all email addresses in order of appearance."""
    return F.regexp_extract_all(text, F.lit(_EMAIL_SEARCH), 0)


def mask_emails(text: ColumnOrName, mask: str = "[email]") -> Column:
    """Replace every email address with `mask`."""
    return F.regexp_replace(text, _EMAIL_SEARCH, re.sub(r"([\\$])", r"\\\1", mask))


def email_domain(address: ColumnOrName) -> Column:
    """Return the lowercase domain of an email address."""
    return F.lower(F.substring_index(address, "@", -1))


def render_template(template: str, values: Mapping[str, ColumnOrName]) -> Column:
    """Substitute `{name}` placeholders in one pass, so inserted text is never expanded again.

    Unknown placeholders are left unchanged, and null values render as empty strings.
    """
    parts = []
    for index, token in enumerate(_PLACEHOLDER.split(template)):
        if index % 2 == 0:
            parts.append(F.lit(token))
        elif token in values:
            parts.append(as_column(values[token]).cast("string"))
        else:
            parts.append(F.lit(f"{{{token}}}"))
    return F.concat_ws("", *parts)


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for empty or unparsable values.

    Dates must match yyyy-MM-dd and timestamps yyyy-MM-ddTHH:mm:ssZ, since a plain cast would accept "2025".
    """
    text = as_column(text)
    if isinstance(data_type, DateType):
        well_formed = is_full_match(text, _ISO_DATE)
    elif isinstance(data_type, TimestampType):
        well_formed = is_full_match(text, _ISO_UTC_TIME)
    else:
        well_formed = text != ""
    return F.when(well_formed, text.try_cast(data_type))


def utf8_text(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 and strip the byte order mark; return null for invalid UTF-8."""
    return F.ltrim(
        F.try_validate_utf8(as_column(content).cast("string")),
        F.lit("\N{BYTE ORDER MARK}"),
    )
