"""Token counts and token alignment, against the tokenizer libraries applied to whole texts. All texts are invented."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gyrescope.llm import alignment, lengths
from gyrescope.llm.perfect import PerfectHash, build_page, page_of

PARTS = [" ", " ", "  ", "\t", "\n", "\x1c", "\x85", "\xa0", " ", "a", "word", "Word", "Σ", "İ", "'s", "'", "<|endoftext|>", "<s>"]
PARTS += ["e", "́", "1", "日本", "한", "\0", "‍", "😀", ".", "<0x0A>", "def", "    "]
SCHEMA = "doc_id long, text string, n_a int, row int, documents int"


def read_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def texts():
    draw = random.Random(3)
    made = ["".join(draw.choices(PARTS + ["▁"] * (k % 9 == 0), k=draw.randint(0, 25))) for k in range(700)]
    return [*made, *made[:50], None, "", " ", "  ", "a ", "x" * 5_000, "many words " * 20_000]


def table(spark, rows):
    """Documents with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(k, t, 1, 1, 1) for k, t in enumerate(rows)], SCHEMA)


def test_token_counts_equal_those_of_whole_texts(spark):
    content = read_file("word_bpe_49k.json").decode()
    library, rows = Tokenizer.from_str(content), texts()
    want = []
    for k, text in enumerate(rows):
        n = len(library.encode(text or "", add_special_tokens=False))
        want.append((k, len((text or "").encode()), n, n > 2048))
    assert sorted(tuple(r) for r in lengths.count_tokens(table(spark, rows), content).collect()) == want
    assert lengths.count_tokens(table(spark, []), content).count() == 0


def test_token_counts_refuse_a_tokenizer_that_keeps_white_space():
    assert lengths.splits_at_white_space(Tokenizer.from_str(read_file("word_bpe_49k.json").decode()))
    assert not lengths.splits_at_white_space(Tokenizer.from_str(read_file("byte_bpe_50k.json").decode()))


class Aligned:
    """One text aligned token by token."""

    def __init__(self, a, b, characters, text):
        self.links, self.groups, self.a, self.b = [], [], [], []
        if not text:
            return
        raw = f" {text}".encode()
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(characters[c] for c in a.id_to_token(k)) for k in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            return
        self.a, self.b = ([(k, sum(map(len, part[:n])), sum(map(len, part[: n + 1]))) for n, k in enumerate(ids)] for ids, part in ((a_ids, a_bytes), (b_ids, b_bytes)))
        self.links = [(i, j) for i, s, e in self.a for j, t, f in self.b if s < f and t < e]
        cuts = sorted({e for *_, e in self.a} & {f for *_, f in self.b})
        for low, high in zip([0, *cuts], cuts):
            self.groups.append("|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in (self.a, self.b)))


@pytest.mark.parametrize("table_pairs", [1 << 23, 40])
def test_alignment_equals_one_token_by_token(spark, table_pairs):
    content, model = read_file("byte_bpe_50k.json").decode(), read_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(content), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    rows = texts()[:-2]
    found = [Aligned(a, b, alignment.byte_level_characters(), text) for text in rows]
    documents = Counter(pair for one in found for pair in set(one.links))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    want = []
    for k, one in enumerate(found):
        top = sum(documents[pair] == best[pair[0]] for pair in one.links)
        digest = hashlib.sha256(";".join(one.groups).encode()).hexdigest() if one.groups else ""
        want.append((k, len(one.a), len(one.b), len(one.groups), len(one.links), top, sum(documents[p] for p in one.links), digest))
    result = alignment.align_tokens(table(spark, rows), content, model, table_pairs=table_pairs)
    assert sorted(tuple(r) for r in result.collect()) == want
    assert sum(not one.links and bool(text) for one, text in zip(found, rows)) > 10


def test_alignment_of_an_empty_table_is_empty(spark):
    assert alignment.align_tokens(table(spark, []), read_file("byte_bpe_50k.json").decode(), read_file("piece_bpe_32k.model")).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 30_000))
    page = page_of(keys, 7)
    pages = [build_page(keys[page == k]) for k in range(7)]
    assert sorted(PerfectHash(pages)(keys)) == list(range(len(keys)))
    share = PerfectHash(pages[2:5], 2, 7)
    inside = (page >= 2) & (page < 5)
    assert sorted(share(keys[inside])) == list(range(inside.sum())) and (share(keys[~inside]) == -1).all()
