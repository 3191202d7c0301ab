"""Find credentials in texts: known shapes, and strings whose characters look random."""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import DataFrame

from tessera.llm.texts import map_texts

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

# A run of characters that keys are written with, long enough to hold one.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
HEX, ALPHANUMERIC = set("0123456789abcdefABCDEF"), re.compile(r"[A-Za-z0-9]+")
# Bits per character from which a window of 20 characters of each class looks random. Random
# windows have about 3.4 (16 symbols) and 4.1 (62 or 64 symbols); words and names have less.
LIMITS = {"hex": 3.0, "alphanumeric": 3.7, "base64": 3.8}
# Strings that look random but are no secrets.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"[0-9_+=-]+",  # numbers, dates and rules
    r"(?i).*(example|placeholder|abcdefghij|0123456789).*",  # stand-ins
    r"[A-Za-z]+([-_/][A-Za-z]+)*[-_/]?[0-9]{0,4}",  # words joined to a name or path, and a number
)


def random_spans(value: str, width: int = 20, limits: dict[str, float] = LIMITS) -> list[tuple[int, int]]:
    """Parts of `value` covered by windows whose Shannon entropy reaches their class's limit.

    The entropy is log2(width) - sum(n * log2 n) / width over the counts n of the window's
    characters; moving the window by one character changes two counts.
    """
    term = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    other = digits = letters = symbols = 0
    for i, char in enumerate(value):
        for c, step in ((value[i - width], -1), (char, 1)) if i >= width else ((char, 1),):
            n = counts.get(c, 0)
            total += term[n + step] - term[n]
            counts[c] = n + step
            other += step * (c not in HEX)
            digits += step * c.isdigit()
            letters += step * c.isalpha()
            symbols += step * (not c.isalnum())
        if i < width - 1 or not digits or not letters:
            continue
        kind = "base64" if symbols else "alphanumeric" if other else "hex"
        if math.log2(width) - total / width >= limits[kind]:
            start = i - width + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, by start and then by kind; ends are exclusive."""
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX_KEY.finditer(text)]
    for m in CANDIDATE.finditer(text):
        if not allowed.fullmatch(m[0]):
            found += [(m.start() + a, m.start() + b, "random") for a, b in random_spans(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan(docs: DataFrame, allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets in each text: (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random).

    `spans` lists all secrets as kind:start:end in code points, comma-joined, by start;
    `base_sha256` is the digest of the same list without the "random" ones. A string that fully
    matches a pattern in `allow` is never reported as random. NULL and empty texts have none.
    A repeated row is scanned and returned again.
    """
    def batch(texts: list) -> dict:
        allowed = re.compile("|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allow)
                             or r"(?!)")
        out: dict[str, list] = {n: [] for n in outputs}
        for text in texts:
            spans = find_secrets(text, allowed)
            for kind in KINDS:
                out[f"n_{kind}"].append(sum(s[2] == kind for s in spans))
            listed = [(f"{kind}:{a}:{b}", kind) for a, b, kind in spans]
            base = ",".join(s for s, kind in listed if kind != "random")
            out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
            out["spans"].append(",".join(s for s, _ in listed))
        return out

    outputs = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string",
               "n_random": "long"}
    return map_texts(docs, ["doc_id"], batch, outputs)
