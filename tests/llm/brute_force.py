"""Pure-Python reference implementations of the operators, with no imports from the library."""

import re
from collections import defaultdict
from fractions import Fraction
from functools import lru_cache
from hashlib import sha256
from itertools import combinations, groupby

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def ascii_lower(text):
    return text.encode().lower().decode()


def classify_url(url, rules):
    host_and_path = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@lru_cache(1024)
def grams(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[shift:] for shift in range(width))))


def find_ngram_overlaps(text, targets, width, threshold):
    """Return (name, n-grams, shared n-grams) for each (name, text) target contained in the text."""
    overlaps = []
    for name, target in targets:
        if size := next(
            (size for size in range(width, 0, -1) if grams(target, size)), 0
        ):
            overlaps.append(
                (name, grams(target, size), grams(target, size) & grams(text, size))
            )
    return [
        overlap
        for overlap in overlaps
        if len(overlap[2]) / len(overlap[1]) >= threshold
    ]


def rank_by_containment(text, targets, width, threshold):
    """Return (name, containment) for the matching (name, text) targets, highest first."""
    max_containment = defaultdict(float)
    for name, target_ngrams, shared_ngrams in find_ngram_overlaps(
        text, targets, width, threshold
    ):
        max_containment[name] = max(
            max_containment[name], len(shared_ngrams) / len(target_ngrams)
        )
    return sorted(max_containment.items(), key=lambda match: (-match[1], match[0]))


def match_licenses(text, templates):
    """Return (license, containment) by match strength, omitting matches covered by stronger ones."""
    candidates = [
        (len(ngrams - shared) - len(shared), name, len(shared) / len(ngrams), shared)
        for name, ngrams, shared in find_ngram_overlaps(text, templates, 3, 0.8)
    ]
    matches = {}
    for penalty, name, containment, shared in sorted(candidates):
        if shared.difference(*(other[3] for other in candidates if other[0] < penalty)):
            matches.setdefault(name, containment)
    return list(matches.items())


def nearest_neighbors(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in top_k
        ]
    return rows


def find_pii_spans(text):
    def is_valid_match(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_spans(documents, window):
    """Return (doc_id, n_bytes, removed spans, retained bytes) for documents with distinct IDs."""
    seen, rows = set(), []
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained)
        )
    return rows


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def similar(documents, width, threshold):
    """Return (a, b, Jaccard similarity) for pairs meeting the threshold. IDs must be distinct."""
    shingle_sets = [
        (doc_id, shingle_set(text, width)) for doc_id, text in sorted(documents)
    ]
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y and Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold))
    ]


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_near_duplicates(documents, width, threshold):
    labels = components(dict(documents), similar(documents, width, threshold))
    return [
        (doc_id, len(shingle_set(text, width)), labels[doc_id])
        for doc_id, text in documents
    ]


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, option) for option in options)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def merkle_leaf(row):
    return sha256_hex(
        "".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)
    )


def merkle_tree(digests, arity):
    """Return the Merkle root and each leaf's proof path as (left, right) siblings per level."""
    paths, positions = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        groups = [
            digests[start : start + arity] for start in range(0, len(digests), arity)
        ]
        for path, (group_no, offset) in zip(
            paths, (divmod(pos, arity) for pos in positions)
        ):
            path.append(
                (
                    "".join(groups[group_no][:offset]),
                    "".join(groups[group_no][offset + 1 :]),
                )
            )
        digests, positions = [sha256_hex("".join(group)) for group in groups], [
            pos // arity for pos in positions
        ]
    return digests[0], paths


def build_manifest(rows, arity=8, presented=lambda row: row):
    """Map (doc_id, source, lang, ...) to (doc_id, leaf, subroot, root, siblings, recomputed root)."""
    languages = sorted(
        {row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, merkle_leaf(row))
    )
    partitions = [
        [row for row in sorted_rows if row[2] == language] for language in languages
    ]
    trees = [
        merkle_tree(list(map(merkle_leaf, partition)), arity)
        for partition in partitions
    ]
    root, subroot_paths = merkle_tree([subroot for subroot, _ in trees], arity)
    manifest = []
    for partition, (subroot, paths), subroot_path in zip(
        partitions, trees, subroot_paths
    ):
        for row, path in zip(partition, paths):
            digest = merkle_leaf(presented(row))
            for left, right in path + subroot_path:
                digest = sha256_hex(left + digest + right)
            siblings = "".join(left + right for left, right in path + subroot_path)
            manifest.append((row[0], merkle_leaf(row), subroot, root, siblings, digest))
    return manifest


def hard_negatives(rows, is_anchor, max_positives=5, max_negatives=10):
    """Return the hard-negative triplets for (vec_id, label, integer vector) rows."""
    labels = {i: label for i, label, _ in rows}
    vectors = [(i, vector) for i, _, vector in rows]
    triplets = []
    for anchor in (row for row in vectors if is_anchor(row[0])):
        ranked = [
            (i, score)
            for _, _, i, score in nearest_neighbors([anchor], vectors, len(rows))
        ]
        positives = [
            (i, score) for i, score in ranked if labels[i] == labels[anchor[0]]
        ]
        negatives = [
            (i, score) for i, score in ranked if labels[i] != labels[anchor[0]]
        ]
        for positive, pos_score in positives[:max_positives]:
            hard = [
                (i, score)
                for i, score in negatives
                if 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            for rank, (negative, score) in enumerate(hard[:max_negatives], 1):
                triplets.append((anchor[0], positive, rank, negative, pos_score, score))
    return triplets


def nullify_int64_overflow(rows):
    """Replace values at or beyond the int64 limits with nulls."""
    return [[x if abs(x) < 2**63 - 1 else None for x in row] for row in rows]
