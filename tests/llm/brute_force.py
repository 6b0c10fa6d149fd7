"""Brute-force reference implementations of the corpus operators, over ``{doc_id: text}``."""

import re
from collections import Counter, defaultdict
from itertools import groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mark_repeated_symbols(sequences, window):
    """Return a mask per document of the symbols covered by an n-gram from an earlier document."""
    seen, masks = set(), {}
    for doc_id, symbols in sorted(sequences.items()):
        ngrams = [symbols[i : i + window] for i in range(len(symbols) - window + 1)]
        masks[doc_id] = mask = [False] * len(symbols)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                mask[i : i + window] = [True] * window
        seen.update(ngrams)
    return masks


def without_repeated_words(texts, window):
    """Return each document's word count, removed word count and deduplicated text."""
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            sum(mask),
            " ".join(w for w, is_dup in zip(words[doc_id], mask) if not is_dup),
        )
        for doc_id, mask in mark_repeated_symbols(words, window).items()
    }


def without_repeated_bytes(texts, window):
    """Return each document's byte count, removed span count and deduplicated bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            sum(is_dup for is_dup, _ in groupby(mask)),
            bytes(byte for byte, is_dup in zip(encoded[doc_id], mask) if not is_dup),
        )
        for doc_id, mask in mark_repeated_symbols(encoded, window).items()
    }


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def near_duplicate_groups(texts, width):
    """Return each document's shingle count and the smallest ID in its component (Jaccard >= 0.8)."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, n_shared in overlaps.items():
            if 100 * n_shared >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component_ids = connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
