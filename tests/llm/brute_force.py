"""Brute-force reference implementations of the operators in plain, unoptimized Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import numpy as np

from gridmart.llm.secrets import SecretRule


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def windows(items: Sequence, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def find_repeated_positions(texts: Iterable[str | None], width: int) -> list[set[int]]:
    """Return each text's word positions covered by n-grams that occur more than once in the corpus."""
    ngrams_per_text = [windows(words(text), width) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(width)
        }
        for ngrams in ngrams_per_text
    ]


def shingles(text: str | None) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def find_jaccard_pairs(sets: Sequence[set]) -> list[tuple[int, int]]:
    """Return the index pairs of sets with a Jaccard similarity of at least 75%."""
    inverted_index = defaultdict(list)
    for index, members in enumerate(sets):
        for member in members:
            inverted_index[member].append(index)
    overlaps = Counter(
        pair for indexes in inverted_index.values() for pair in combinations(indexes, 2)
    )
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)
    ]


def find_cosine_pairs(vectors: np.ndarray, min_cosine: float) -> list[tuple[int, int]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return [
        (a, b)
        for a, b in np.argwhere(normalized @ normalized.T >= min_cosine).tolist()
        if a < b
    ]


def min_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum id in each node's connected component. Edges are pairs of indexes."""
    min_ids, edges = list(ids), list(edges)
    while any(min_ids[a] != min_ids[b] for a, b in edges):
        for a, b in edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def find_secret_spans(
    text: str | None, rules: Sequence[SecretRule]
) -> list[tuple[str, int, int]]:
    spans = sorted(
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in spans]


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def seeded_random_draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def find_benchmark_matches(
    texts: Iterable[str | None], items: Iterable[tuple], width: int = 10
) -> list[tuple[int, set[int], list]]:
    """Return each text's word count, matched word positions and matching benchmark item ids."""
    index = defaultdict(set)
    for item_id, text in items:
        if tokens := plain_words(text):
            for ngram in windows(tokens, min(width, len(tokens))):
                index[ngram].add(item_id)
    sizes, results = set(map(len, index)), []
    for tokens in map(plain_words, texts):
        matches = [
            (i, ngram)
            for n in sizes
            for i, ngram in enumerate(windows(tokens, n))
            if ngram in index
        ]
        ids = {item_id for _, ngram in matches for item_id in index[ngram]} - {None}
        results.append(
            (
                len(tokens),
                {i + k for i, ngram in matches for k in range(len(ngram))},
                sorted(ids),
            )
        )
    return results


def apply_infilling(doc_id: int | None, units: Sequence[str], seed: int = 1) -> tuple:
    """Return the unit count, fill-in-the-middle format, prefix and middle lengths, and output text."""
    text, n = "".join(units), len(units)
    first_draw, second_draw, fim_draw, format_draw = seeded_random_draws(seed, doc_id)
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return n, "plain", None, None, text
    start, end = sorted([first_draw % (n + 1), second_draw % (n + 1)])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if format_draw % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def feature_hashes(text: str | None, max_n: int = 3) -> list[int]:
    tokens = plain_words(text)
    ngrams = (ngram for n in range(1, max_n + 1) for ngram in windows(tokens, n))
    return [zlib.crc32(" ".join(ngram).encode()) for ngram in ngrams]


def importance_sample(
    docs: list[tuple], target: Iterable[str], percent: int = 5
) -> list[tuple]:
    """Return the id, feature count, weight, score and rank for each (id, text) pair."""
    doc_buckets = [[crc % 10_000 for crc in feature_hashes(text)] for _, text in docs]
    raw_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        crc % 10_000 for text in target for crc in feature_hashes(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * raw_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in raw_counts.items()
    }
    rows = []
    for (doc_id, _), buckets in zip(docs, doc_buckets):
        weight = sum(log_ratios[bucket] for bucket in buckets)
        noise = math.floor(
            -1000
            * math.log(-math.log((seeded_random_draws(42, doc_id)[0] + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), weight, weight + noise, None])
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(plain_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return list(map(tuple, rows))


def count_first_fit_bins(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of bins used by first-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = next(
            (i for i, space in enumerate(free_space) if space >= length), None
        )
        if bin_index is None:
            free_space.append(capacity - length)
        else:
            free_space[bin_index] -= length
    return len(free_space)


def letter_grams(text: str) -> list[tuple]:
    tokens = (
        "".join(chars)
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    )
    return [
        ngram
        for token in tokens
        for size in (3, 4, 5)
        for ngram in windows(f" {token} ", size)
    ]


def languages(
    training_data: Iterable[tuple], texts: Iterable[str], min_share: float
) -> list[tuple]:
    """Return each text's best-matching language, n-gram count and fraction of n-grams matched."""
    profiles = {}
    for lang, training_text in training_data:
        counts = Counter(letter_grams(training_text))
        profiles[lang] = {
            ngram for ngram, n in counts.items() if n >= min_share * counts.total()
        }
    results = []
    for ngrams in map(letter_grams, texts):
        hits = {
            lang: sum(ngram in profile for ngram in ngrams)
            for lang, profile in profiles.items()
        }
        best_lang = max(hits, key=lambda lang: (hits[lang], -len(profiles[lang])))
        results.append((best_lang, len(ngrams), hits[best_lang] / len(ngrams)))
    return results


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute Spark's variant of 32-bit MurmurHash3, which treats each trailing byte as a block."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    tail_start = len(data) - len(data) % 4
    blocks = [
        *np.frombuffer(data[:tail_start], "<i4").tolist(),
        *np.frombuffer(data[tail_start:], "i1"),
    ]
    for block in map(int, blocks):
        seed = (
            rotate_left(seed ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    value = seed % 2**32 ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        value = (value ^ value >> shift) * factor % 2**32
    return (value + 2**31) % 2**32 - 2**31


def likelihood_ratios(
    texts: Sequence[str], trusted: Iterable[str], buckets: int
) -> list[float]:
    """Return each text's mean trusted-to-raw log-likelihood ratio over its unigrams and bigrams."""

    def hash_ngrams(text: str) -> list[int]:
        unigram_hashes = [
            murmur3(token.encode()) for token in re.findall(r"\w+|[^\w\s]+", text)
        ]
        pairs = (np.array(pair, "<i4") for pair in windows(unigram_hashes, 2))
        bigram_hashes = [
            murmur3(second.tobytes(), murmur3(first.tobytes()))
            for first, second in pairs
        ]
        return [value % buckets for value in unigram_hashes + bigram_hashes]

    trusted_counts, raw_counts = (
        Counter(b for text in corpus for b in hash_ngrams(text))
        for corpus in (trusted, texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        b: math.log((trusted_counts[b] + 1) / (n * scale + 1))
        for b, n in raw_counts.items()
    }
    return [np.mean([log_ratios[b] for b in hash_ngrams(text)]) for text in texts]
