"""Tokenizer alignment against a plain version that walks every byte of every text."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from downfield.llm import jobs, token_links

FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def made_up_texts() -> list[str | None]:
    """Invented texts, some of them deliberately odd."""
    draw = random.Random(5)
    alphabet = [*" \n\t ab.é中'<>| ▁\x00🙂", "the", " of", "<|endoftext|>", "</s>", "<0x41>", "  "]
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 40))) for _ in range(150)]
    prose = "Lines of plain prose, again and again; Überall wächst 12345 Gras.\n  Next  line "
    return [None, "", " ", "  ", "▁", "a ", prose, prose, prose * 300, "x" * 3000, *texts]


def plain_alignment(rows: list[tuple], folder: str) -> dict[int, tuple]:
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = {}
    for number, text in rows:
        whole = f" {text}".encode() if text else b""
        encoded = byte_level.encode(f" {text}", add_special_tokens=False) if text else None
        a, b, marks = [], [], (Counter(), Counter())
        if text:
            a = list(encoded.ids)
            b = pieces.encode(text)
            names = [pieces.id_to_piece(i) for i in b]
            raw = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in names]
            if b"".join(raw) != whole:
                a, b = [], []
        if a:
            # A byte-level token has a character for each of its bytes.
            sizes = [len(token) for token in encoded.tokens], [len(r) for r in raw]
            owners = [[i for i, size in enumerate(s) for _ in range(size)] for s in sizes]
            links = sorted(set(zip(*owners)))
            ends = [set(np.cumsum(s).tolist()) for s in sizes]
            shared = sorted(ends[0] & ends[1])
            groups, begin = [], 0
            for end in shared:
                parts = [dict.fromkeys(o[begin:end]) for o in owners]
                groups.append("|".join(",".join(str(ids[i]) for i in part) for ids, part in zip((a, b), parts)))
                begin = end
            found[number] = (len(a), len(b), groups, [(a[i], b[j]) for i, j in links])
        else:
            found[number] = (0, 0, [], [])
    counts = Counter(link for *_, links in found.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        number: (
            n_a, n_b, len(groups), len(links),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for number, (n_a, n_b, groups, links) in found.items()
    }


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def aligned(docs, folder):
    return token_links.align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def test_alignment_equals_a_plain_walk_over_the_bytes(spark, folder):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, chunk int, pairs string")
    got = {r.doc_id: (*(r[f] for f in FIELDS), r.groups_sha256) for r in aligned(docs.repartition(3), folder).collect()}
    assert got == plain_alignment(rows, folder)


def test_rows_with_missing_and_repeated_ids_stay(spark, folder):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_a) for r in aligned(docs, folder).collect())
    assert got == [(0, 0), (0, 1), (1, 2), (1, 2)]


def test_an_empty_table_gives_an_empty_result(spark, folder):
    assert aligned(spark.createDataFrame([], "doc_id long, text string"), folder).count() == 0


def test_tokens_of_a_group_are_counted_in_pairs(spark, folder):
    row = aligned(spark.createDataFrame([(1, "antidisestablishmentarianism")], "doc_id long, text string"), folder).first()
    assert row.n_links <= row.n_shared <= row.n_a * row.n_b


def test_the_query_returns_every_document(spark, small):
    found = jobs.tokenizer_alignment(spark, small)
    assert found.columns[:8] == ["doc_id", *FIELDS, "groups_sha256"]
    assert found.count() == spark.read.parquet(f"{small}/documents.parquet").count()
