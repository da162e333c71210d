"""Plain Python versions of the corpus operators, one text at a time."""

import hashlib
import math
import re
from collections import Counter, defaultdict

WHITE = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def repeated_lines(docs, least=10):
    key = lambda line: ascii_lower(line.strip(WHITE))
    lines = [(i, (t or "").split("\n")) for i, t in docs]
    seen = Counter(k for _, own in lines for k in {key(x) for x in own})
    drop = {k for k, n in seen.items() if k and n >= least}
    out = []
    for i, own in lines:
        kept = [x for x in own if key(x) not in drop]
        out.append((i, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def contamination(docs, items, width=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for a in range(max(1, len(own) - width + 1) if own else 0):
            windows[tuple(own[a:a + width])].add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for a in range(len(own) - size + 1):
                names = windows.get(tuple(own[a:a + size]))
                if names:
                    hit.update(range(a, a + size))
                    found |= names
        out.append((i, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(own)))
    return out


def text_counts(docs):
    out = []
    for i, text in docs:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        at = defaultdict(list)
        for a in range(len(own) - 2):
            at[tuple(own[a:a + 3])].append(a)
        again = {a + k for places in at.values() if len(places) > 1 for a in places for k in range(3)}
        out.append((i, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
                    len(lines) - len(set(lines)), len(again), len(own) < 50 or 100 * len(again) > 50 * len(own)))
    return out


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(docs):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    out = []
    for i, text in docs:
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, good) in enumerate(kinds)
                       for m in re.finditer(pattern, text or "") if good(m))
        out.append((i, ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)))
    return out


def shingle_set(text, size=5):
    own = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if len(own) < size:
        return {tuple(own)} if own else set()
    return {tuple(own[a:a + size]) for a in range(len(own) - size + 1)}


def similar_documents(docs):
    sets = [(i, shingle_set(t)) for i, t in docs]
    top = {i: i for i, _ in sets}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    under = defaultdict(list)
    for k, (_, own) in enumerate(sets):
        for x in own:
            under[x].append(k)
    for k, (i, own) in enumerate(sets):
        shared = Counter(j for x in own for j in under[x] if j < k)
        for j, n in shared.items():
            other, theirs = sets[j]
            if 100 * n >= 80 * (len(own) + len(theirs) - n):
                a, b = sorted((root(i), root(other)))
                top[b] = a
    return [(i, len(own), root(i)) for i, own in sets]


def repeated_passages(docs, width=20):
    seen, out = set(), []
    for i, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0, d[1] or "")):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        drop = set()
        for a in range(len(own) - width + 1):
            window = tuple(own[a:a + width])
            if window in seen:
                drop.update(range(a, a + width))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(own) if k not in drop)
        out.append((i, len(own), len(drop), kept))
    return out


def ranked_search(docs, items, most=50):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    held = [(i, own, sum(own.values())) for i, own in ((i, Counter(terms(t))) for i, t in docs) if own]
    total, among = sum(n for *_, n in held), Counter(w for _, own, _ in held for w in own)
    out = []
    for item, text in items:
        weights = {w: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * among[w] + 1))) for w in set(terms(text))}
        scores = []
        for i, own, n in held:
            longness = 50 + 50 * n * len(held) // total
            score = sum(x * (10**9 * own[w] // (1000 * own[w] + 20 * longness)) for w, x in weights.items() if own[w])
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:most], 1)]
    return out


def spelling_variants(docs, min_chars=5, min_count=3):
    runs = Counter(w for _, t in docs for w in re.findall("[A-Za-z\u00c0-\u00ff]+", ascii_lower(t or "")))
    words = {w: n for w, n in runs.items() if len(w) >= min_chars and n >= min_count}
    letters = {c for w in words for c in w}
    near, form = {}, {}
    for w in words:
        cuts = [(w[:k], w[k:]) for k in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
        edits |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = (edits & words.keys()) - {w}
        best = min(near[w], key=lambda x: (-words[x], x), default=w)
        if words[best] >= 2 * words[w]:
            form[w] = best
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return out
