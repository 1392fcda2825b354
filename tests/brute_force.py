"""Brute-force, single-process statements of the core rules, for tests only.

They read the same Parquet tables with pyarrow and apply the rules row by
row in plain Python, so the Spark plans can be compared with an independent
implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

# Unicode White_Space characters, by code point.
WHITE_SPACE = "".join(chr(c) for c in [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
])
DECIMAL_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
WALL = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
WATCHLIST = {"Rabat": 1, "Casablanca": 2, "Marrakesh": 3}


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def strict_json(value):
    """(ok, document) for a standard JSON text; single quotes, NaN and repeated keys fail."""
    if value is None:
        return False, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return False, None

    def no_constants(name):
        raise ValueError(name)

    def unique(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return True, json.loads(text, parse_constant=no_constants, object_pairs_hook=unique)
    except ValueError:
        return False, None


def canonical(name):
    stripped = (name or "").strip(WHITE_SPACE)
    low = stripped.lower()
    if low == "rabat":
        return "Rabat"
    if "casablanca" in low:
        return "Casablanca"
    if "marrake" in low:
        return "Marrakesh"
    return stripped or "Unknown"


def measure(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.match(v):
        return float(v)
    return None


def wall_clock(text):
    if not isinstance(text, str) or not WALL.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def accepted_messages(folder):
    """Accepted messages of weather_obs, one per (partition, offset), as dicts."""
    seen, out = set(), []
    for r in rows(folder, "topic_messages"):
        if r["topic"] != "weather_obs" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        ok, doc = strict_json(r["value"])
        if not ok or not isinstance(doc, dict):
            continue
        city = doc.get("CityName")
        if not isinstance(city, str) or city == "":
            continue
        ct = doc.get("CreationTime")
        ct_text = ct if isinstance(ct, str) else ""
        cd = doc.get("CreationDate")
        out.append({
            "partition": r["partition"], "offset": r["offset"], "timestamp": r["timestamp"],
            "CityName": city, "city": canonical(city),
            "Temperature": measure(doc.get("Temperature")), "Humidity": measure(doc.get("Humidity")),
            "CreationTime": ct_text,
            "CreationDate": cd if isinstance(cd, str) and cd != "" else ct_text[:10],
            "event": wall_clock(ct),
        })
    return out


def split_csv_line(line):
    """Fields of a CSV line with '"' quotes and backslash escapes, as (text, quoted)."""
    fields, cur, quoted, in_q, i = [], [], False, False, 0
    while i < len(line):
        c = line[i]
        if in_q:
            if c == "\\" and i + 1 < len(line):
                cur.append(line[i + 1])
                i += 1
            elif c == '"':
                in_q = False
            else:
                cur.append(c)
        elif c == '"' and not cur:
            in_q, quoted = True, True
        elif c == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(c)
        i += 1
    fields.append(("".join(cur), quoted))
    return fields


def archive_row(line):
    f = split_csv_line(line) + [(None, False)] * 5
    def text(k):
        v, q = f[k]
        return None if v is None or (v == "" and not q) else v
    def num(k, kind):
        v = text(k)
        if v is None:
            return None
        try:
            if kind is int:
                x = int(v) if re.fullmatch(r"[+-]?\d+", v) else None
                return x if x is not None and -2**31 <= x < 2**31 else None
            return float(v)
        except ValueError:
            return None
    return (text(0), num(1, float), num(2, int), text(3), text(4))


def file_lines(content):
    text = bytes(content).decode("utf-8", "replace")
    if text == "":
        return []
    if text.endswith("\n"):
        text = text[:-1]
    return text.split("\n")


def usable_rows(file):
    """Rows of one listed archive file; none unless it is a part file with a line of five fields."""
    name = file["path"].rsplit("/", 1)[-1]
    if not re.fullmatch(r"part-.*\.csv", name) or file["length"] == 0:
        return []
    lines = file_lines(file["content"])
    if max((len(split_csv_line(x)) for x in lines), default=0) < 5:
        return []
    return [archive_row(x) for x in lines]


def part_rows(folder):
    return [row for file in rows(folder, "archive_files") for row in usable_rows(file)]
