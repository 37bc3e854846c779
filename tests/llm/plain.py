"""Plain one-row-at-a-time versions of the corpus operators, for comparison."""

import hashlib
import re

import xxhash

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all values found by their form."""
    out = []
    for k, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def passage_hits(docs: list[tuple], items: list[tuple], width: int) -> list[tuple]:
    """(id, words, words hit, item ids) of each document."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + width]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (key := tuple(w[k:k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[key]
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not words:
        return 0
    runs = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(prints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest id reachable from each id over links of at most ``bits`` differing bits."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in prints}


def repeated_bytes(docs: dict[int, str | None], width: int) -> dict[int, bytes]:
    """Per document a mark (1) for each byte in a string that starts in an earlier document too."""
    seen, out = {}, {}
    raw = {k: (t or "").encode() for k, t in docs.items()}
    for k in sorted(raw):
        mark = bytearray(len(raw[k]))
        for i in range(len(raw[k]) - width + 1):
            if seen.setdefault(raw[k][i:i + width], k) < k:
                mark[i:i + width] = b"\1" * width
        out[k] = bytes(mark)
    return out


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
