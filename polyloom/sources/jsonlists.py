"""Split a JSON array into raw element strings, since Spark cannot hold a very large array as a single value."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*([\[\]{}:,]?)[ \t\r\n]*")


def iter_array_elements(text: str, key: str | None = None) -> Iterator[str]:
    """Iterate over the raw JSON elements of the top-level array, or of the array under `key` if `text` is an object.

    Raises `json.JSONDecodeError` for any other input, possibly after some elements have been yielded.
    """
    if key is not None and _DELIMITER_PATTERN.match(text)[1] == "{":
        text = dict(_iter_members(text, "{}")).get(key, "")
    return (element for _, element in _iter_members(text, "[]"))


def _iter_members(text: str, brackets: str) -> Iterator[tuple[str | None, str]]:
    def raise_unexpected(description: str) -> None:
        raise json.JSONDecodeError(f"Unexpected {description}", text, pos)

    def expect(delimiter: str) -> int:
        match = _DELIMITER_PATTERN.match(text, pos)
        return (
            match.end()
            if match[1] == delimiter
            else raise_unexpected(f"text in place of '{delimiter}'")
        )

    decode = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=raise_unexpected
    ).raw_decode
    pos, key = 0, None
    pos = first_member_pos = expect(brackets[0])
    while _DELIMITER_PATTERN.match(text, pos)[1] != brackets[1]:
        pos = pos if pos == first_member_pos else expect(",")
        if brackets == "{}":
            key, pos = decode(text, pos)
            pos = expect(":") if isinstance(key, str) else raise_unexpected("key")
        start, (_, pos) = pos, decode(text, pos)
        yield key, text[start:pos]
    if expect(brackets[1]) < len(text):
        raise_unexpected("text after the end")
