"""Token files: exact round trips, and ids as the tokenizer itself gives them."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmerge.llm.queries import tokenizer_file
from feedmerge.llm.token_files import WordIds, decode_ids, encode_ids, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_numbers_of_every_size_come_back():
    draw = np.random.default_rng(3)
    for documents in (0, 1, 2, 50):
        counts = draw.integers(0, 9, documents)
        numbers = draw.integers(0, 2 ** draw.choice([1, 8, 9, 16, 17, 24, 25, 32], counts.sum())).astype(np.uint32)
        control, data, controls, sizes = encode_ids(numbers, counts)
        assert controls.tolist() == [-(-count // 4) for count in counts] and len(control) == controls.sum()
        widths = [max(1, -(-int(number).bit_length() // 8)) for number in numbers]
        assert sizes.tolist() == [sum(widths[end - count : end]) for end, count in zip(np.cumsum(counts), counts)]
        assert decode_ids(control, data, counts).tolist() == numbers.tolist()


def test_words_give_the_tokenizers_ids(tokenizer):
    encoder = WordIds(tokenizer_file("word_bpe_49k.json"))
    assert encoder.by_word and not WordIds(tokenizer_file()).by_word
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", " ", "a", "Don't", "ΣΑΣ", "42", "é", "é", "́", "日本", "🙂", "...", "<|endoftext|>", "\x1c"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(3000)]
    for text, ids in zip(texts, map(encoder.of, texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_letter_gives_the_tokenizers_ids(tokenizer):
    encoder = WordIds(tokenizer_file("word_bpe_49k.json"))
    for char in map(chr, range(0x590)):
        text = f"{char}a{char}9 a{char}'s"
        assert np.frombuffer(encoder.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_with_and_without_signs_are_kept_once():
    """Each different word takes memory once, however it is written and whatever stands next to it."""
    encoder = WordIds(tokenizer_file("word_bpe_49k.json"))
    encoder.of("Tree tree tree, (tree) TREE.\ntree")
    assert len(encoder) + len(encoder.part_ids) <= len(["tree", ",", "(", ")", "."])


def test_files_hold_every_document_in_order(spark, docs, no_docs, texts, tokenizer, tmp_path):
    write_token_files(docs.repartition(5), tokenizer_file("word_bpe_49k.json"), str(tmp_path / "files"))
    rows = read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    found = Counter((row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4"))) for row in rows)
    assert found == Counter((doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)) for doc_id, text in texts)
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda doc_id: 2**63 if doc_id is None else doc_id)
    end = 0
    for row in rows:
        assert row.start == end and row.n_tokens == len(row.token_ids) // 4
        end += row.n_tokens
    write_token_files(no_docs, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_files_follow_each_other(spark, tmp_path, monkeypatch):
    """Places run on over many files, and very long texts are kept whole."""
    monkeypatch.setattr("feedmerge.llm.token_files.FILE_BYTES", 4000)
    monkeypatch.setattr("feedmerge.llm.token_files.FILE_BLOCKS", 2)
    monkeypatch.setattr("feedmerge.llm.token_files.BLOCK_IDS", 100)
    rows = [(n, f"word{n} " * (n % 50)) for n in range(300)] + [(300, "long text " * 200_000), (301, " " * 1_000_000), (302, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write_token_files(docs, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "files"))
    read = read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    assert [row.doc_id for row in read] == list(range(303))
    assert [row.start for row in read] == [0, *np.cumsum([row.n_tokens for row in read])[:-1]]
    assert read[300].n_tokens == 400_001 and read[301].n_tokens == 1
