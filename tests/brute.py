"""Plain-Python restatements of the jobs' rules, for brute-force comparison."""

from __future__ import annotations

import bisect
import json
import re

UNKNOWN = "未知地域"
_UNQUOTED = re.compile(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:')
_DOTTED = re.compile(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})")


def tokens(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens dropped, "" -> [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def ip_number(text: str):
    m = _DOTTED.fullmatch(text)
    if not m or any(int(x) > 255 for x in m.groups()):
        return None
    a, b, c, d = map(int, m.groups())
    return (a << 24) + (b << 16) + (c << 8) + d


def json_object(line: str):
    """The line's JSON object (last duplicate member wins, names may be unquoted), or None."""
    s = line.strip(" \t\r\n")
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        obj = json.loads(_UNQUOTED.sub(r'\1"\2":', s), object_pairs_hook=dict)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def parse_line(line: str):
    """(reason, clientip, ip_num) for one access-log line."""
    s = line.strip(" \t\r\n")
    if not (s.startswith("{") and s.endswith("}")):
        return "bad_json", None, None
    try:
        obj = json.loads(_UNQUOTED.sub(r'\1"\2":', s), object_pairs_hook=dict)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(obj, dict):
        return "bad_json", None, None
    value = obj.get("clientip")
    if value is None:
        return "no_clientip", None, None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    num = ip_number(text)
    if num is None:
        return "bad_address", text, None
    return None, text, num


class Rules:
    def __init__(self, lines: list[str]):
        rules = []
        for line in lines:
            p = line.split("|")
            rules.append((int(p[2]), int(p[3]), p[6], p[7]))
        rules.sort()
        self.rules = rules
        self.starts = [r[0] for r in rules]

    def find(self, ip: int):
        i = bisect.bisect_right(self.starts, ip) - 1
        if i >= 0 and self.rules[i][0] <= ip <= self.rules[i][1]:
            return self.rules[i]
        return None

    def area(self, ip: int) -> str:
        r = self.find(ip)
        return r[2] + r[3] if r else UNKNOWN
