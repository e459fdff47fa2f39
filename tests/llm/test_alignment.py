"""Aligned tokens against a plain comparison of all token ends."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedmerge.llm import alignment
from feedmerge.llm.alignment import align_tokens, overlapping, stretches
from feedmerge.llm.packing import token_bytes
from feedmerge.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_of_words_are_those_of_the_whole_text(model, texts):
    pieces = alignment.PieceIds(model)
    odd = ["a  b", " a", "a ", "\u2581 x", "a\u2581b c", "<s> </s> <0x41>", "a\x00 b\u3000c", "\n \n", "x" * 5000 + " y"]
    for text in [text for _, text in texts if text] + odd:
        assert np.frombuffer(pieces.of(text), "<u4").tolist() == pieces.model.encode(text), text[:40]


def test_stretches_cut_at_every_common_end():
    for seed in range(300):
        draw = random.Random(seed)
        total = draw.randint(1, 60)
        share = draw.choice([0.1, 0.5, 0.9, 1])
        a = sorted({total, *(n for n in range(1, total) if draw.random() < share)})
        b = sorted({total, *(n for n in range(1, total) if draw.random() < share)})
        groups = []
        for first, end, other, other_end, one_to_one in stretches(a, b):
            if one_to_one:
                assert end - first == other_end - other
                groups += [((n,), (n - first + other,)) for n in range(first, end)]
            else:
                groups.append((tuple(range(first, end)), tuple(range(other, other_end))))
        cuts = sorted(set(a) & set(b))
        expected = [
            (tuple(n for n, end in enumerate(a) if low < end <= high), tuple(n for n, end in enumerate(b) if low < end <= high))
            for low, high in zip([0, *cuts], cuts)
        ]
        assert groups == expected
        spans_a, spans_b = list(zip([0, *a], a)), list(zip([0, *b], b))
        assert set(zip(*(side.tolist() for side in overlapping(np.array(a), np.array(b))))) == {
            (i, j) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e
        }


def brute_force(texts, model):
    """Every column, from lists of tokens with their byte ranges."""
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_proto=model)

    def ranges(ids, of):
        at, out = 0, []
        for number in ids:
            out.append((number, at, at + len(of(number))))
            at = out[-1][2]
        return out

    def piece_bytes(number):
        piece = pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()

    documents, counts = [], Counter()
    for doc_id, text in texts:
        a = b = []
        if text:
            a = ranges(byte_level.encode(" " + text, add_special_tokens=False).ids, lambda n: token_bytes(byte_level.id_to_token(n)))
            b = ranges(pieces.encode(text), piece_bytes)
            if b"".join(piece_bytes(n) for n, _, _ in b) != f" {text}".encode():
                a = b = []
        links, at = [], 0
        for n, start, end in a:
            while at < len(b) and b[at][2] <= start:
                at += 1
            links += [(n, m) for m, s, e in b[at : at + end - start + 1] if s < end and start < e]
        cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
        inside = [defaultdict(list), defaultdict(list)]
        for side, tokens in zip(inside, (a, b)):
            number = 0
            for n, _, end in tokens:
                side[number].append(str(n))
                number += end == cuts[number]
        groups = ";".join(",".join(inside[0][n]) + "|" + ",".join(inside[1][n]) for n in range(len(cuts)))
        documents.append((doc_id, len(a), len(b), len(cuts), links, groups))
        counts.update(links)
    highest = Counter()
    for (_, m), count in counts.items():
        highest[m] = max(highest[m], count)
    return Counter(
        (doc_id, n_a, n_b, n_groups, len(links), groups, sum(counts[one] == highest[one[1]] for one in links), sum(counts[one] for one in links))
        for doc_id, n_a, n_b, n_groups, links, groups in documents
    )


def test_alignment(spark, docs, no_docs, texts, model, monkeypatch):
    expected = brute_force(texts, model)
    found = align_tokens(docs.repartition(3), tokenizer_file(), model)
    assert Counter(map(tuple, found.collect())) == expected
    odd = [(1, "a▁b"), (2, " <s> </s> <unk> <0x41> <|endoftext|>"), (3, "日本 é 🙂\x00\x01"), (4, "  two  spaces\n\n\tand \r\n tabs "), (5, "it's 12345 x"), (6, " ")]
    found = align_tokens(spark.createDataFrame(odd, "doc_id long, text string"), tokenizer_file(), model)
    assert Counter(map(tuple, found.collect())) == brute_force(odd, model)
    assert align_tokens(no_docs, tokenizer_file(), model).count() == 0


def test_chunks_share_counts(spark, texts, model, monkeypatch):
    """Counts cover the corpus, however the documents are cut into chunks; very long texts stay whole."""
    texts = [*texts, (20, "Bigger pieces of text. " * 50_000), (21, " " * 1_000_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    whole = Counter(map(tuple, align_tokens(docs, tokenizer_file(), model, digest=True).collect()))
    monkeypatch.setattr(alignment, "CHUNK_LINKS", 50)
    assert Counter(map(tuple, align_tokens(docs, tokenizer_file(), model, digest=True).collect())) == whole
    assert {len(row[5]) for row in whole} == {0, 64}
