"""Naive reference implementations of the operators, used as test oracles."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def mix_hash(value):
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def word_hash(word):
    data = word.encode()
    chunks = (
        (int.from_bytes(data[i : i + 8], "little"), len(data) - i)
        for i in range(0, len(data), 8)
    )
    return (
        sum(
            mix_hash(chunk + remaining * GOLDEN_RATIO_64) for chunk, remaining in chunks
        )
        % 2**64
    )


def ngram_probability(text, weights, bias):
    """Return the sigmoid of the bias plus the mean weights of words, word bigrams and character 2-, 3- and 4-grams."""
    hashes = list(map(word_hash, words(text)))
    characters = [int.from_bytes(char.encode()) for char in text or ""]
    groups = [
        hashes,
        [
            mix_hash(word - next_word)
            for word, next_word in zip(hashes, [*hashes[1:], 0])
        ],
    ]
    for length in (2, 3, 4):
        ngrams = (characters[i : i + length] for i in range(len(characters)))
        groups.append(
            [
                sum(char * GOLDEN_RATIO_64**pos for pos, char in enumerate(ngram, 1))
                % 2**64
                for ngram in ngrams
            ]
        )
    means = [
        sum(float(weights[ngram_hash >> 46]) for ngram_hash in group) / len(group)
        for group in groups
        if group
    ]
    return 1 / (1 + math.exp(-bias - sum(means)))


def passage_features(text):
    def sqrt_frequencies(values, bins, min_total):
        return [
            math.sqrt(values.count(value) / max(len(values), min_total))
            for value in range(bins)
        ]

    data, tokens = (text or "").encode(), words(text)
    n_passages = max(1, math.ceil(len(tokens) / 64))
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    word_bounds = [
        passage * len(tokens) // n_passages for passage in range(n_passages + 1)
    ]
    word_starts = [word.start() for word in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    byte_bounds = [0, *(word_starts[bound] for bound in word_bounds[1:-1]), len(data)]
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    doubled = {pos for pos in range(len(tokens) - 1) if tokens[pos] == tokens[pos + 1]}
    for passage in range(n_passages):
        passage_bytes, positions = data[
            byte_bounds[passage] : byte_bounds[passage + 1]
        ], set(range(word_bounds[passage], word_bounds[passage + 1]))
        buckets = [word_hash(tokens[pos]) % 128 for pos in positions]
        repetition = [
            len(positions & marked) / max(len(positions), 1)
            for marked in (doubled, repeated)
        ]
        length = [len(positions) / 64, len(positions) / max(len(passage_bytes), 1)]
        yield sqrt_frequencies(passage_bytes, 256, 128) + sqrt_frequencies(
            buckets, 128, 32
        ) + repetition + length


def attention_score(text, weights):
    """Encode each passage, pool the encodings with gated attention, and score the result."""
    encoded = [
        np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        for features in passage_features(text)
    ]
    gated = [
        np.tanh(hidden @ weights["content"]) / (1 + np.exp(-hidden @ weights["gate"]))
        for hidden in encoded
    ]
    pooled = np.average(
        encoded,
        axis=0,
        weights=[math.exp(hidden @ weights["salience"]) for hidden in gated],
    )
    return 1 / (1 + math.exp(-pooled @ weights["output"] - weights["output_bias"][0]))


def repeats(texts, length):
    """Map each id to the byte spans that also occur under a smaller id, and the bytes left after removing them."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows, mask = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + length] = b"x" * length
        seen.update(windows)
        remaining = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", mask)],
            remaining,
        )
    return results


def shingles(text, width):
    tokens = [word.encode().lower() for word in words(text)]
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def links(sets, threshold):
    """Return the Jaccard similarity of every pair of ids that meets the threshold."""
    min_similarity = Fraction(str(threshold))
    similarities = {}
    for (a, left), (b, right) in combinations(sorted(sets.items()), 2):
        if min(len(left), len(right)) + 1 > threshold * max(
            len(left), len(right)
        ) and not left.isdisjoint(right):
            if (
                similarity := Fraction(len(left & right), len(left | right))
            ) >= min_similarity:
                similarities[a, b] = float(similarity)
    return similarities


def components(ids, pairs):
    neighbours, component_ids = defaultdict(set), {}
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def compute_target_sizes(sizes, weights, ratio=1.5, max_epochs=2):
    budget, uncapped, capped = ratio * sum(sizes.values()), set(sizes), {}
    while uncapped:
        per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return capped


def shards(rows, limit, bucket=1):
    """Map each id in the ``(id, 62-bit hash, bytes)`` rows to a shard by recursively splitting oversized buckets."""
    if sum(size for _, _, size in rows) <= limit or len(rows) == 1:
        return {doc_id: bucket for doc_id, _, _ in rows}
    halves = [
        [row for row in rows if row[1] >> (62 - bucket.bit_length()) & 1 == bit]
        for bit in (0, 1)
    ]
    return shards(halves[0], limit, 2 * bucket) | shards(
        halves[1], limit, 2 * bucket + 1
    )


def nearest(vectors, query_id, k):
    """Return the top ``k`` ``(vec_id, score)`` pairs by inner product, excluding the query itself."""

    def inner_product(vector):
        total = 0.0
        for a, b in zip(vector, vectors[query_id]):
            total += a * b
        return total

    scores = [
        (vec_id, inner_product(vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


def hashed_ngrams(text, buckets=10_000):
    tokens = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [
        crc32(b" ".join(tokens[i : i + n])) % buckets
        for n in (1, 2, 3)
        for i in range(len(tokens) - n + 1)
    ]


def importance_ranks(rows, target, percent=5, min_words=20):
    """Return the id, feature count, weight, score and rank of each ``(doc_id, text)`` row."""
    features = [hashed_ngrams(text) for _, text in rows]
    raw_counts = Counter(bucket for doc_features in features for bucket in doc_features)
    target_counts = Counter(bucket for text in target for bucket in hashed_ngrams(text))
    totals = raw_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * totals[0] / ((raw_counts[b] + 1) * totals[1])
            )
        )
        for b in raw_counts
    }
    results, candidates = [], []
    for (doc_id, _), doc_features in zip(rows, features):
        weight = sum(map(log_ratios.get, doc_features))
        id_hash = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(doc_features), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(doc_features) >= len(
            hashed_ngrams("a " * min_words)
        ):
            candidates.append(results[-1])
    candidates.sort(key=lambda result: (-result[3], result[0]))
    for rank, result in enumerate(candidates[: percent * len(candidates) // 100], 1):
        result[4] = rank
    return list(map(tuple, results))


def find_pii_matches(text):
    """Return the ``(kind, start, end)`` of every valid email, IP address, card number and phone number match."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(map(int, str(digit << pos % 2)))
                for pos, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, is_valid, m)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


def product_quantize(rows, parts=8, entries=16, rounds=6):
    """Train codebooks on ``(vec_id, vector)`` rows and return them with each valid row's id, code and squared error."""
    valid_rows = [
        (i, v)
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row))
    width = max([1, *(-(-len(vector) // parts) for _, vector in valid_rows)])
    scaled = [
        [math.floor(4096 * x) for x in vector] + [0] * (parts * width - len(vector))
        for _, vector in valid_rows
    ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    codebooks, assignments = [], []
    for subspace in range(parts):
        subvectors = [
            vector[subspace * width : (subspace + 1) * width] for vector in scaled
        ]
        codebook = subvectors[:entries]
        for _ in range(rounds):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            for index, members in clusters.items():
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    per_row = zip(valid_rows, zip(*assignments))
    return codebooks, [
        (i, bytes(index for _, index in matches), sum(d for d, _ in matches))
        for (i, _), matches in per_row
    ]
