"""Tokens against the tokenizer itself; places against the rules of packing."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from feedmerge.llm.packing import TokenIds, best_fit_runs, pack, token_pieces
from feedmerge.llm.queries import tokenizer_file


def test_ids_equal_the_tokenizers():
    encoder = TokenIds(tokenizer_file())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "a", "Don't", "x1", "42", "é", "日本", "🙂", "...", "<|endoftext|>", "\x1c", "\u0301"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(12)))
        assert np.frombuffer(encoder.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_are_cut_and_packed(docs, no_docs, texts, tmp_path, spark):
    capacity = 64
    token_pieces(docs, tokenizer_file(), capacity).write.parquet(str(tmp_path / "pieces"))
    rows = pack(spark.read.parquet(str(tmp_path / "pieces")), capacity).collect()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.token_ids) // 4 and (row.length == capacity or row.piece == 0)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    encoder = TokenIds(tokenizer_file())
    tokens = sum(len(encoder.of(text or "")) // 4 + 1 for _, text in texts)
    assert sum(row.length for row in rows) == tokens
    token_pieces(no_docs, tokenizer_file()).write.parquet(str(tmp_path / "none"))
    assert pack(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_runs_follow_best_fit():
    """As many sequences as best-fit takes piece by piece, longest first."""
    for seed in range(30):
        draw = random.Random(seed)
        pieces = Counter(draw.randint(1, 50) for _ in range(300))
        gaps: list[int] = []
        for length in sorted(pieces.elements(), reverse=True):
            fitting = [gap for gap in gaps if gap >= length]
            gap = min(fitting, default=50)
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
        runs = best_fit_runs(pieces, 50)
        assert max(first + count for _, _, count, first, _ in runs) == len(gaps)
        placed = Counter()
        for length, _, count, _, _ in runs:
            placed[length] += count
        assert placed == pieces
