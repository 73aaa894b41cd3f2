"""Token alignment against a plain reading with the tokenizers' own libraries, over made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import alignment, queries

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id bigint, text string, a string, b_ends string"  # with names that the operator uses


def letters():
    """Byte-level BPE writes visible Latin-1 bytes as themselves, others as letters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


def plain_groups(texts):
    """Per text: [(ids of A, ids of B)] of each group."""
    first, second, byte = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), letters()
    first.encode_special_tokens = True
    for text in texts:
        if not text:
            yield []
            continue
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [
            (i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
            for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))
        ]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            yield []
            continue
        ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
        groups, at = [], [0, 0]
        for end in sorted(ends[0] & ends[1]):
            group = []
            for n, side in enumerate((a, b)):
                ids = []
                while side and at[n] < end:
                    i, t = side.pop(0)
                    ids.append(i)
                    at[n] += len(t)
                group.append(ids)
            groups.append(tuple(group))
        yield groups


def expected(texts):
    found = list(plain_groups(texts))
    counts = Counter((a[-1], b[-1]) for groups in found for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(line.encode()).hexdigest() if line else "",
        )


def made_up():
    rng = random.Random(8)
    parts = ["harbour", "the", " ", "  ", "\n", " \n", "\t", "é", "日本", "▁", "<s>", "<|endoftext|>", "<0x0A>", "\x00", "'s", "!", "12", "\r\n", "\xa0"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(300)]
    prose = [" ".join(rng.choice("a wonderful harbourmaster unbelievably read seventeen newspapers".split()) for _ in range(n)) for n in (5, 5000)]
    return [None, "", " ", "\n", "x", *odd, *prose, prose[0], prose[0]]


def test_alignment_equals_a_plain_reading(spark, tmp_path):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "x", "x", "y")], SCHEMA).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.token_alignment(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    wanted = list(expected([*texts, "x"]))
    assert rows.pop(None) == wanted.pop()
    assert [rows[i] for i in range(len(texts))] == wanted
    assert alignment.describe_alignment(docs.limit(0), A, B).count() == 0


def test_groups_of_tokens(spark):
    docs = spark.createDataFrame([(1, "unbelievably late", "", "")], SCHEMA)
    row = alignment.align_tokens(docs, A, B).first()
    groups = list(plain_groups(["unbelievably late"]))[0]
    cut = lambda ids, ends: [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]
    assert list(zip(cut(row.a, row.a_ends), cut(row.b, row.b_ends), strict=True)) == groups


def test_long_chains_of_overlapping_tokens():
    """Tokens of 2 bytes against one of 1 byte and then 2 bytes again: they end together only at the very end."""
    a, b = np.full(1000, 2), np.array([1, *[2] * 999, 1])
    assert [ends.tolist() for ends in alignment.last_tokens(a, b)] == [[999], [1000]]
    assert [ends.tolist() for ends in alignment.last_tokens(a, a)] == [list(range(1000))] * 2
