"""Plain-Python versions of the jobs, for comparison on small rows."""

import hashlib
from collections import Counter, defaultdict

import xxhash


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def without_repeats(texts, length):
    """(bytes, removed bytes, removed runs, digest of the rest) per text, from a count of all windows."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        rows.append((len(d), sum(gone), runs, sha(kept)))
    return rows


def simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """The least node of each node's component, by search over all pairs."""
    least = {}
    for start in sorted(nodes):
        if start not in least:
            todo = [start]
            while todo:
                node = todo.pop()
                if node not in least:
                    least[node] = start
                    todo += [n for n in nodes if n not in least and linked(node, n)]
    return least


def merge_by_rank(word, ranks):
    """Byte-pair merging by repeated search for the lowest rank."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while True:
        found = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks), default=None)
        if found is None:
            return [ranks[p] for p in parts]
        i = found[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def groups(keys):
    found = defaultdict(list)
    for i, k in enumerate(keys):
        found[k].append(i)
    return found
