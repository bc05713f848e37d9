"""Token overlaps of two tokenizers, against a plain version that encodes whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from costspark.llm import alignment
from costspark.llm.alignment import align_tokens, merge_path
from costspark.llm.tokens import load_ranks

NAMES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one, two = Tokenizer.from_file(f"{folder}/{NAMES[0]}"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{NAMES[1]}")
    one.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        a_bytes = [bytes(value[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(None)
            continue
        a_end, b_end = np.cumsum(list(map(len, a_bytes))).tolist(), np.cumsum(list(map(len, b_bytes))).tolist()
        links = [(x, y) for x, ex, nx in zip(a, a_end, a_bytes) for y, ey, ny in zip(b, b_end, b_bytes) if ex - len(nx) < ey and ey - len(ny) < ex]
        groups, low = [], 0
        for end in sorted(set(a_end) & set(b_end)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= end) for ids, ends in ((a, a_end), (b, b_end))))
            low = end
        found.append((len(a), len(b), links, groups))
    count = Counter(pair for x in found if x for pair in set(x[2]))
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], len(x[3]), len(x[2]), sum(count[p] == most[p[0]] for p in x[2]), sum(count[p] for p in x[2]), hashlib.sha256(";".join(x[3]).encode()).hexdigest())
            for x in found]


def test_overlaps_equal_those_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    pieces = ["it's", "'", " ", "  ", "\n", " \n", "\t", "1", "2024", "²", "é", "日本", "!", "...", "🙂", "naïve", "the", " the", "<|endoftext|>", "<s>", "<0x41>", "\x00", " ", "unbelievable", "ing"]
    pick = random.Random(8)
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randint(1, 60))) for _ in range(200)]
    texts += [None, "", " ", "a ", "a▁b", "▁", "the the the", "the the the", "word " * 3000, "x" * 5000]
    files = [load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in NAMES]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, N_LINKS string, block long")
    rows = {r["doc_id"]: r for r in align_tokens(docs, *files).collect()}
    assert [tuple(rows[i])[2:] for i in range(len(texts))] == _plain(texts)
    assert all(r["block"] == i for i, r in rows.items())
    assert align_tokens(docs.where("doc_id < 0"), *files).count() == 0
    assert align_tokens(docs.select("text").limit(3), *files).count() == 3


def test_merge_path_in_pieces_of_any_length():
    pick = np.random.default_rng(1)
    for steps in (1, 2, 7, 64):
        for _ in range(50):
            a, b = (np.unique(np.r_[pick.integers(1, 60, pick.integers(0, 40)), 60]) for _ in range(2))
            left, right, shared = merge_path(a, b, steps)
            ends = np.union1d(a, b)
            assert left.tolist() == np.searchsorted(a, ends).tolist() and right.tolist() == np.searchsorted(b, ends).tolist()
            assert ends[shared].tolist() == np.intersect1d(a, b).tolist()
