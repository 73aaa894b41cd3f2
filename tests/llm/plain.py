"""The corpus operators' results, worked out plainly for one text or a few at a time."""

from __future__ import annotations

import hashlib
import re
import zlib

import xxhash
from tokenizers import Tokenizer

CAPITALS = {c: c + 32 for c in range(65, 91)}
SECRETS = {
    "assign": (re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(CAPITALS)) if w]
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), seed=42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most=2):
    """{id: smallest id reachable} from {id: fingerprint}."""
    ids = sorted(prints)
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= most:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


def bench_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))


def contamination(text, items):
    """(words, words hit, ids of the items that occur) for one text and {id: item text}."""
    words, hit, found = bench_words(text), set(), set()
    places = {}
    for size in range(1, 14):
        for i in range(len(words) - size + 1):
            places.setdefault(tuple(words[i : i + size]), []).append(i)
    for item, item_text in items.items():
        own = bench_words(item_text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in places.get(tuple(own[i : i + size]), ()):
                hit.update(range(at, at + size))
                found.add(item)
    return len(words), len(hit), sorted(map(str, found))


def secrets(text):
    """[(start, kind, end)] in order."""
    order = list(SECRETS)
    found = [
        (m.start(), order.index(kind), m.end())
        for kind, (pattern, group, least) in SECRETS.items()
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return [(start, order[kind], end) for start, kind, end in sorted(found)]


def token_ids(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text):
    """(words, their characters, symbols, repeated lines, words in repeated windows)."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    places = {}
    for i, window in enumerate(windows):
        places.setdefault(window, []).append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
