"""Plain-Python statements of the record rules, used as brute-force models
in tests.  They read the Parquet tables with pandas and loop over rows."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import pandas as pd

from tidewater.functions.jsonrules import OPTIONAL_FIELDS, REQUIRED_FIELDS


class _Repeats:
    def __init__(self) -> None:
        self.found = False

    def hook(self, pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            self.found = True
        return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_strict(text: str):
    """Parse one JSON value (surrounding JSON white space allowed).

    Returns ``(value, repeated)``; raises ``ValueError`` when the text is not
    exactly one JSON value."""
    rep = _Repeats()
    value = json.loads(text, object_pairs_hook=rep.hook,
                       parse_constant=_reject_constant)
    return value, rep.found


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def classify_text(text: str | None) -> tuple[str, str | None]:
    """Status and shape of a decoded payload that is valid UTF-8."""
    if text is None:
        return "tombstone", None
    try:
        doc, repeated = parse_strict(text)
    except (ValueError, RecursionError):
        return "bad_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if repeated:
        return "repeated_key", None
    if any(doc.get(f) is None for f in REQUIRED_FIELDS):
        return "missing_field", None
    types = {k: json_type(v) for k, v in doc.items()}
    if (types["movie"] != "string"
            or types["user_id"] != "integer" or types["timestamp"] != "integer"
            or types["rating"] not in ("integer", "number")
            or any(f in doc and types[f] != "string" for f in OPTIONAL_FIELDS)):
        return "wrong_type", None
    if not 1.0 <= doc["rating"] <= 5.0:
        return "out_of_range", None
    present = sum(f in doc for f in OPTIONAL_FIELDS)
    return "ok", ("v2" if present == 2 else "v1" if present == 0 else "partial")


def classify_bytes(value: bytes | None) -> tuple[str, str | None]:
    """Status and shape of a raw message value."""
    if value is None:
        return "tombstone", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    return classify_text(text)


def title_key(title):
    return " ".join(unicodedata.normalize("NFC", title).split()).lower()


def messages(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/rating_messages.parquet")
    return df.drop_duplicates(subset=["topic", "partition", "offset"])


def text_of(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def record(value, need_utf8=True):
    """The parsed object when the value is a valid record, else None."""
    if value is None:
        return None
    raw = bytes(value)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        if need_utf8:
            return None
        text = raw.decode("utf-8", "replace")
    try:
        doc, repeated = parse_strict(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, dict) or repeated:
        return None
    return doc


def validate(folder):
    out = Counter()
    for r in messages(folder).itertuples():
        s, shape = classify_bytes(r.value)
        out[(r.topic, r.partition, r.offset, s, shape)] += 1
    return out


def field_sets(folder):
    agg = {}
    for r in messages(folder).itertuples():
        d = record(r.value)
        if d is None:
            continue
        k = ",".join(sorted(d.keys()))
        n, lo, hi = agg.get(k, (0, r.timestamp, r.timestamp))
        agg[k] = (n + 1, min(lo, r.timestamp), max(hi, r.timestamp))
    return {k: (v[0], v[1].to_pydatetime().replace(tzinfo=None),
                v[2].to_pydatetime().replace(tzinfo=None)) for k, v in agg.items()}


def field_types(folder):
    out = Counter()
    for r in messages(folder).itertuples():
        d = record(r.value)
        if d is None:
            continue
        for k, v in d.items():
            out[(k, json_type(v))] += 1
    return out


def lags(folder):
    rows = []
    for r in messages(folder).itertuples():
        d = record(r.value)
        if d is None or json_type(d.get("timestamp", "x")) != "integer" or "timestamp" not in d:
            continue
        broker = int(r.timestamp.value // 1000 // 1_000_000)
        rows.append((r.topic, r.partition, r.offset, broker - d["timestamp"], d["timestamp"]))
    return rows


def title_variants(folder):
    spellings = defaultdict(Counter)
    for r in messages(folder).itertuples():
        d = record(r.value)
        if d is None or not isinstance(d.get("movie"), str):
            continue
        m = d["movie"]
        key = " ".join(unicodedata.normalize("NFC", m).split()).lower()
        spellings[key][m] += 1
    return {k: (len(c), sum(c.values())) for k, c in spellings.items() if len(c) >= 2}


def id_collisions(folder):
    per = defaultdict(list)
    for r in messages(folder).itertuples():
        d = record(r.value)
        if d is None:
            continue
        i = d.get("_id")
        if isinstance(i, dict) and list(i.keys()) == ["$oid"] and isinstance(i["$oid"], str):
            per[i["$oid"]].append(bytes(r.value).decode("utf-8"))
    return {k: (len(v), len(set(v))) for k, v in per.items() if len(v) >= 2}


def typed(folder):
    out = {}
    for r in messages(folder).itertuples():
        raw = text_of(r.value)
        d = record(r.value, need_utf8=False)
        valid = d is not None
        row = {"raw": raw, "valid": valid, "fields": list(d.keys()) if d is not None else None}
        d = d or {}

        def s(k):
            return d[k] if isinstance(d.get(k), str) else None

        def i(k):
            v = d.get(k)
            ok = json_type(v) == "integer" and -2**63 <= v < 2**63 if k in d else False
            return v if ok else None

        def n(k):
            v = d.get(k)
            return float(v) if k in d and json_type(v) in ("integer", "number") else None

        row.update(movie=s("movie"), user_id=i("user_id"), rating=n("rating"),
                   timestamp=i("timestamp"), format=s("format"), actor=s("actor"))
        out[(r.topic, r.partition, r.offset)] = row
    return out
