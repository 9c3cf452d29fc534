"""Removal of repeated byte strings against a plain search through a set of all earlier ones."""

from __future__ import annotations

import random

import pytest

from downfield.llm import chunks, jobs, repeated_bytes

SCHEMA = "doc_id long, text string, chunk string"


def plain_removal(rows: list[tuple], length: int) -> dict:
    seen, found = set(), {}
    for number, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        found[number] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return found


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts with shared passages at shifting places, copies, loops and short texts."""
    draw = random.Random(seed)

    def noise(count: int) -> str:
        return "".join(draw.choices("abcdeé \n", k=count))

    shared = [noise(draw.randint(90, 400)) for _ in range(6)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 700, "ab" * 300, shared[0], shared[0], noise(5000)]
    while len(texts) < 120:
        text = noise(draw.randint(0, 300))
        for passage in draw.sample(shared, draw.randint(0, 3)):
            begin = draw.randint(0, 60)
            text += passage[begin : len(passage) - draw.randint(0, 60)] + noise(draw.randint(0, 20))
        texts.append(draw.choice([text, text, text, draw.choice(texts)]))
    return texts


@pytest.mark.parametrize(("length", "seed"), [(100, 1), (100, 2), (30, 3), (7, 4)])
def test_removal_equals_a_search_through_all_strings(spark, monkeypatch, length, seed):
    # Small chunks and buckets, so that texts meet across both.
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", 6_000)
    monkeypatch.setattr(chunks, "BUCKET_BYTES", 9_000)
    monkeypatch.setattr(repeated_bytes, "SEARCHED_BYTES", 1_000)
    texts = made_up_texts(seed)
    numbers = random.Random(seed).sample(range(1000), len(texts))
    rows = list(zip(numbers, texts))
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = repeated_bytes.remove_repeated_bytes(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == plain_removal(rows, length)


def test_rows_with_missing_and_repeated_ids_keep_one_copy(spark):
    text = "".join(random.Random(1).choices("abcdef", k=150))
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (None, text, ""), (None, None, "")], SCHEMA)
    found = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 150), (1, 0), (1, 150)]


def test_an_empty_table_gives_an_empty_result(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_widths_double_up_to_the_threshold():
    assert repeated_bytes.rank_widths(100) == [25, 50, 100]
    assert repeated_bytes.rank_widths(30) == [8, 16, 30]


def test_the_query_returns_every_document(spark, small):
    found = jobs.repeated_bytes_removed(spark, small)
    assert found.columns[:5] == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert found.count() == spark.read.parquet(f"{small}/documents.parquet").count()
