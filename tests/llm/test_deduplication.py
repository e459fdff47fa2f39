"""Near-duplicates, repeated lines and repeated passages against brute force."""

import re
from collections import Counter

import numpy as np
import xxhash

from feedmerge.llm.line_duplicates import drop_repeated_lines, perfect_hash
from feedmerge.llm.near_duplicates import first_of_each_group, linked_clusters, near_duplicate_groups
from feedmerge.llm.repeated_passages import drop_repeated_passages

LAST = 2**63 - 1
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {code: code + 32 for code in range(65, 91)}


def found(df):
    return Counter(map(tuple, df.collect()))


def order(doc_id):
    return LAST if doc_id is None else doc_id


def test_repeated_lines(docs, no_docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)

    holders: dict[str, set] = {}
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(order(doc_id))
    expected = Counter()
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if min(holders.get(key(line), {order(doc_id)})) == order(doc_id)]
        expected[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert found(drop_repeated_lines(docs)) == expected
    assert any(row[3] for row in expected)
    assert drop_repeated_lines(no_docs).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    for n in (1, 2, 3, 50, 3000):
        keys = np.random.default_rng(n).integers(0, 2**63, (2, n), dtype=np.uint64)
        assert sorted(perfect_hash(*keys)[3]) == list(range(n))


def test_repeated_passages(docs, no_docs, texts):
    first: dict[tuple, int] = {}
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text in texts]
    for doc_id, words in split:
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            first[window] = min(first.get(window, LAST), order(doc_id))
    expected = Counter()
    for doc_id, words in split:
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < order(doc_id):
                gone.update(range(at, at + 13))
        kept = [word for at, word in enumerate(words) if at not in gone]
        expected[doc_id, " ".join(kept), len(words), len(gone)] += 1
    assert found(drop_repeated_passages(docs)) == expected
    assert any(row[3] for row in expected)
    assert drop_repeated_passages(no_docs).count() == 0


def simhash(text):
    words = WORD.findall((text or "").translate(UPPER))
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, no_docs, texts):
    prints = [simhash(text) for _, text in texts]
    groups = [{n} for n in range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    expected = Counter()
    for n, (doc_id, _) in enumerate(texts):
        ids = [texts[member][0] for member in groups[n] if texts[member][0] is not None]
        expected[doc_id, prints[n], min(ids, default=None)] += 1
    got = near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id")
    assert Counter((a, b % 2**64, c) for a, b, c in map(tuple, got.collect())) == expected
    assert near_duplicate_groups(no_docs).count() == 0
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(group) for group in groups})


def test_large_lists_are_linked_like_small_ones():
    # 2,000 numbers that differ in two bytes only, against all pairs
    numbers = sorted(set(np.random.default_rng(1).integers(0, 2**16, 2000).tolist()))
    label = {number: number for number in numbers}

    def root(number):
        while label[number] != number:
            number = label[number]
        return number

    for a in numbers:
        for b in numbers:
            if b < a and (a ^ b).bit_count() <= 2:
                label[max(root(a), root(b))] = min(root(a), root(b))
    expected: dict[int, set] = {}
    for number in numbers:
        expected.setdefault(root(number), set()).add(number)
    got = sorted(sorted(cluster) for cluster in linked_clusters(numbers, 2))
    assert got == sorted(sorted(cluster) for cluster in expected.values() if len(cluster) > 1)
