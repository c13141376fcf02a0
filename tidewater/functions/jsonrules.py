"""A JSON reader for texts of any length, depth and size of numbers.

Spark's own parser reads nearly all records, but it gives up on numbers of over
1,000 digits and on values nested over 1,000 levels deep.  ``scan`` reads what is
left.  It neither recurses nor converts numbers, and it tells whether a text is one
JSON object, which fields it has and whether any key is repeated.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring
from typing import NamedTuple

REQUIRED_FIELDS = ("movie", "user_id", "rating", "timestamp")
OPTIONAL_FIELDS = ("format", "actor")

# What Spark's parser surely reads.
_DIGITS, _DEPTH, _BYTES = 400, 400, 1 << 20

_TOKEN = re.compile(r"""[ \t\n\r]*+(?:
    (?P<string>"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")
  | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)
  | (?P<word>true|false|null)
  | (?P<mark>[][{}:,]))""", re.VERBOSE)


class Scan(NamedTuple):
    """A text that is one JSON value.  ``members`` has the name and the text of every
    field of an object, repeated ones too; it is null for other values."""

    members: list[tuple[str, str]] | None
    repeated: bool  # a key stands twice in one object, at any level
    plain: str | None  # the object with stand-ins for values that Spark can't read


def _plain_number(text: str) -> str:
    """A short number of the same kind and, as a double, the same value."""
    if len(text) <= _DIGITS:
        return text
    if text.lstrip("-").isdigit():
        return text[:_DIGITS]
    short = repr(float(text))
    return short.replace("inf", "1e999")


def scan(text: str) -> Scan | None:
    """Read a text; null if it is not exactly one JSON value."""
    open_: list[set | None] = []  # the keys of each open object, null for an array
    members, plain, repeated = [], [], False
    at, key, start, hard, follows = 0, "", 0, False, "value"
    while follows != "end":
        token = _TOKEN.match(text, at)
        if not token:
            return None
        kind, own, at = token.lastgroup, token[token.lastgroup], token.end()
        if follows in ("key", "key or }") and kind == "string":
            name = scanstring(own, 1)[0]
            repeated |= name in open_[-1]
            open_[-1].add(name)
            if len(open_) == 1:
                key, start, hard = name, 0, False
            follows = ":"
            continue
        if follows == ":" and own == ":":
            follows = "value"
            continue
        if follows == ", or end" and own == ",":
            follows = "value" if open_[-1] is None else "key"
            continue
        if follows in ("value", "value or ]") and own not in ("]", "}", ":", ","):
            if len(open_) == 1 and open_[0] is not None:
                start = at - len(own)
            if own in ("{", "["):
                open_.append(set() if own == "{" else None)
                hard |= len(open_) > _DEPTH
                follows = "key or }" if own == "{" else "value or ]"
                if len(open_) == 1:
                    top = own
                continue
            hard |= kind == "number" and len(own) > _DIGITS
            if not open_:
                top = own
        elif open_ and own == ("]" if open_[-1] is None else "}") and follows in ("value or ]", "key or }", ", or end"):
            open_.pop()
            if not open_:
                follows = "end"
                continue
        else:
            return None
        # A value has ended.
        follows = ", or end" if open_ else "end"
        if len(open_) == 1 and open_[0] is not None:
            value = text[start:at]
            members.append((key, value))
            if value[0] in "{[" and (hard or len(value) > _BYTES):
                value = "{}" if value[0] == "{" else "[]"
            elif value[0] in "-0123456789":
                value = _plain_number(value)
            plain.append(f"{json.dumps(key)}:{value}")
    if text[at:].strip(" \t\n\r"):
        return None
    if top != "{":
        return Scan(None, repeated, None)
    return Scan(members, repeated, "{" + ",".join(plain) + "}")
