"""Plain versions of the corpus operators' rules, for comparison on small rows."""

import hashlib
import re

import xxhash

WORD = r"[^\x20\x09-\x0D]+"
IDENTIFIERS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(WORD, text or "")


def text_stats(text):
    text = text or ""
    found = words(text)
    seen, copies = set(), 0
    for line in text.split("\n"):
        if words(line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def identifiers(text):
    found = []
    for order, (kind, pattern) in enumerate(IDENTIFIERS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans_digest(text):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in identifiers(text)).encode()).hexdigest()


def simhash(text):
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(fingerprints, max_bits=3):
    """Smallest linked id of each id."""
    ids = list(fingerprints)
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest
