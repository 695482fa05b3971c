"""Brute-force reference implementations of the reports, computed from (doc_id, text) rows."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby

import tokenizers
import xxhash

from dockledger.llm.tokenizer import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def sliding_windows(items, size):
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def assign_fold(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def library_tokenizer(name):
    return tokenizers.Tokenizer.from_file(str(tokenizer_path(name)))


def word_model_scores(rows):
    doc_tokens = [[*split_lowercase_words(text), None] for _, text in rows]
    held_out_mask = [assign_fold(doc_id) == 1 for doc_id, _ in rows]
    counts = Counter(
        t
        for tokens, held_out in zip(doc_tokens, held_out_mask, strict=True)
        if not held_out
        for t in tokens
    )
    total = counts.total()
    denominator = total + 0.5 * (len(counts) + 1)
    return [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 0.5) / denominator) for token in tokens
            ),
        )
        for (doc_id, _), held_out, tokens in zip(
            rows, held_out_mask, doc_tokens, strict=True
        )
    ]


def is_within_edit_distance(left, right, max_edits):
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        i for i in range(len(left) + 1) if left[i : i + 1] != right[i : i + 1]
    )
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def line_dedup(rows, max_edits=1, min_chars=None):
    min_chars = min_chars or max_edits + 1
    seen_by_length, results = defaultdict(set), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            lengths = [
                length for length in lengths if min(length, len(line)) >= min_chars
            ]
            candidates = (
                candidate for length in lengths for candidate in seen_by_length[length]
            )
            if not split_words(line):
                retained_lines.append(line)
                continue
            if line in seen_by_length[len(line)]:
                continue
            if not any(
                is_within_edit_distance(line, candidate, max_edits)
                for candidate in candidates
            ):
                retained_lines.append(line)
            seen_by_length[len(line)].add(line)
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return [results[row] for row in rows]


def bpe_round_trip(rows):
    tokenizer = library_tokenizer(WORD_TOKENIZER)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(decoded)


def substring_dedup(rows, size=50):
    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for window in sliding_windows(split_words(text), size):
            min_rank_by_window.setdefault(" ".join(window), rank(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        for start, window in enumerate(sliding_windows(split_words(text), size)):
            if min_rank_by_window[" ".join(window)] < rank(doc_id):
                words[start : start + size] = [None] * size
        yield doc_id, len(words), words.count(None), sha256(
            " ".join(filter(None, words))
        )


def pieces(rows, capacity=2048):
    tokenizer = library_tokenizer(BYTE_TOKENIZER)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                pack_token_ids(ids[start:end])
            )


def pack_best_two_fit(lengths, capacity):
    """Pack pieces into one sequence at a time, yielding each sequence's sorted piece lengths."""
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in remaining.copy():
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        free_space = capacity - sum(packed[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= free_space
        ]
        if pairs and len(packed) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            packed += pair
        yield sorted(packed)


def exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), rank(row[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    for content, ids in groups.items():
        for index, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), index == 0, sha256(content)


def base_measures(rows):
    for doc_id, text in rows:
        words = tuple(split_words(text))
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigram_counts = Counter(sliding_windows(words, 3))
        repeat_starts = [
            i
            for i, window in enumerate(sliding_windows(words, 3))
            if trigram_counts[window] > 1
        ]
        n_repeated_words = len(
            {start + offset for start in repeat_starts for offset in range(3)}
        )
        yield (
            *(doc_id, len(words), sum(map(len, words))),
            *(
                sum(map((text or "").count, "#*$%&|<>")),
                len(lines) - len(set(lines)),
                n_repeated_words,
            ),
            len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
        )


def simhash_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def linked_groups(fingerprints, radius):
    """Map each fingerprint to its connected component, linking at Hamming distance <= `radius`."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in components[
            left
        ]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def simhash_dedup(rows):
    fingerprints = [(doc_id, simhash_fingerprint(text)) for doc_id, text in rows]
    components = linked_groups([fingerprint for _, fingerprint in fingerprints], 3)
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other in fingerprints
            if other in components[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, key=rank)


def suffix_dedup(rows, size=400):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in encoded_docs for window in sliding_windows(data, size)
    )
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, size)):
            if counts[window] > 1:
                removal_mask[start : start + size] = b"\1" * size
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        yield doc_id, len(data), sum(removal_mask), n_spans, sha256(retained_bytes)
