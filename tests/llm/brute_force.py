"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def deduplicate_lines(rows, min_documents, min_chars=1, keep_first=False):
    occurrences_by_line = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        for line_number, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_line[
                line.strip(WHITESPACE).translate(ASCII_LOWERCASE_MAP)
            ].append((row, line_number))
    duplicates = set()
    for key, occurrences in occurrences_by_line.items():
        if (
            len(key) >= min_chars
            and len({row for row, _ in occurrences}) >= min_documents
        ):
            duplicates.update(occurrences[keep_first:])
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if (row, line_number) not in duplicates
        ]
        yield row[0], row[1] and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


def get_shingles(text, length=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def find_near_duplicates(rows, threshold, shingle_size=5):
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    candidate_ids = [
        doc_id
        for doc_id, shingles in shingle_sets.items()
        if shingles and doc_id is not None
    ]

    def jaccard_similarity(left_id, right_id):
        n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
        return Fraction(
            n_shared,
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_shared,
        )

    component_ids = components(
        shingle_sets,
        (
            pair
            for pair in combinations(candidate_ids, 2)
            if jaccard_similarity(*pair) >= Fraction(threshold)
        ),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def count_longest_match_tokens(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word.removeprefix(max(matches, key=len)), count + 1
    return count


def segmentations(word, pieces):
    if not word:
        yield []
    for piece in pieces:
        if word.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in segmentations(word.removeprefix(piece), pieces)
            )


def product_quantize(
    vectors, n_subspaces=8, n_centroids=16, n_iterations=6, scale=4096
):
    """Return the codebooks and each vector's codes and quantization error. ``vectors`` must be sorted by key."""
    subspace_dim = len(vectors[0]) // n_subspaces
    scaled_vectors = [[math.floor(scale * x) for x in vector] for vector in vectors]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), code)
            for code, centroid in enumerate(codebook)
        )

    codebooks, assignments = [], []
    for start in range(0, n_subspaces * subspace_dim, subspace_dim):
        subvectors = [vector[start : start + subspace_dim] for vector in scaled_vectors]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            for code, members in clusters.items():
                codebook[code] = [
                    sum(coordinates) // len(members) for coordinates in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(code for _, code in encoding), sum(error for error, _ in encoding))
        for encoding in zip(*assignments)
    ]


def build_prefix_trie(conversations):
    """Yield trie nodes for a mapping of conversation ID to ``(role, text)`` turns, fully enumerating each subtree."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(node[:-1] for node in conv_ids_by_prefix if node)
    for node, conv_ids in conv_ids_by_prefix.items():
        subtree = {
            tuple(conversations[c][:end])
            for c in conv_ids
            for end in range(len(node), len(conversations[c]) + 1)
        }
        n_words_saved = sum(
            (len(conv_ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = conv_ids_by_prefix[node[:-1]][0] if node else None
        n_leaves = sum(not n_children[prefix] for prefix in subtree)
        yield conv_ids[0], len(node), parent_id, len(conv_ids), n_children[
            node
        ], n_leaves, n_words_saved, sha256(terminal_ids.encode()).hexdigest()


def contains_benchmark_item(doc_tokens, item_tokens, ngram_size=8):
    """Check every offset for the benchmark item, matching both literally and with names and numbers masked."""

    def mask_token(token):
        return "#" if token.isdigit() else "@" if token.istitle() else token

    def count_conflicts(pairs):
        name_pairs = {pair for pair in pairs if pair[0].istitle()}
        return (
            len(pairs)
            - len({item_token for item_token, _ in pairs})
            + len(name_pairs)
            - len({doc_token for _, doc_token in name_pairs})
        )

    length = min(ngram_size, len(item_tokens))
    for normalize in (str, mask_token):
        covered_positions = set()
        for offset in range(-len(item_tokens), len(doc_tokens)):
            matched_positions = set()
            for start in range(max(-offset, 0), len(item_tokens) - length + 1):
                item_ngram, doc_ngram = (
                    [*map(normalize, tokens[:length])]
                    for tokens in (item_tokens[start:], doc_tokens[start + offset :])
                )
                if (
                    item_ngram == doc_ngram
                    and sum(token not in "#@" for token in item_ngram) >= 3
                ):
                    matched_positions.update(range(start, start + length))
            substitutions = [
                (item_tokens[i], doc_tokens[i + offset])
                for i in matched_positions
                if normalize(item_tokens[i]) in "#@"
            ]
            if count_conflicts(set(substitutions)) <= 0.2 * len(substitutions):
                covered_positions |= matched_positions
        if (
            len(covered_positions) >= 13
            or len(covered_positions) / len(item_tokens) >= 0.8
        ):
            return True
    return False
