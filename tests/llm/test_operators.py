"""Each operator against a plain Python version on small rows, odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from downfield.llm import (
    byte_pairs,
    exact_copies,
    jobs,
    line_rules,
    mixing,
    near_copies,
    ngram_scores,
    passages,
    token_files,
    toxicity,
    web_archive,
)
from downfield.llm.chunks import corpus_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, lang string"


def made_up_texts(count: int = 60, seed: int = 3) -> list[str | None]:
    """Invented texts: shared passages, copies, near copies, odd white space, NULL."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(80)]
    shared = " ".join(draw.choices(vocabulary, k=30))
    texts = [None, "", " \n\t ", "one", "x" * 3000, " 　 a b", shared, shared]
    while len(texts) < count:
        words = draw.choices(vocabulary, k=draw.randint(1, 120))
        kind = draw.random()
        if kind < 0.3:
            words[len(words) // 2 : len(words) // 2] = shared.split()
        elif kind < 0.5 and texts[-1]:
            words = texts[-1].split(" ")
            words[draw.randrange(len(words))] = "edited"
        elif kind < 0.6:
            texts.append(draw.choice(texts))
            continue
        texts.append(draw.choice([" ", " ", "\n", "  "]).join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i * 3 % 61, t, [None, "b", "a", "é"][i % 4], 7, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs, texts, empty, spark):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    expected = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items()
        for i in g
    }
    assert set(map(tuple, exact_copies.group_exact_copies(docs).collect())) == expected
    assert set(map(tuple, exact_copies.group_exact_copies(docs, salts=1).collect())) == expected
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_copies.group_exact_copies(empty).count() == 0


def test_exact_copies_with_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_copies.group_exact_copies(rows.repartition(4)).collect()
    assert Counter((r.keep_id, r.group_size) for r in found) == {(1, 3): 3, (None, 1): 1}
    assert sum(r.kept for r in found) == 2
    kept = exact_copies.drop_exact_copies(rows.repartition(4)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a"), (None, "b")]


def simhash(text: str) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = WORD.findall(words)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_copies(docs, texts, empty):
    prints = {i: simhash(t) for i, t in texts.items()}
    root = {i: i for i in prints}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = {(i, f"{p:016x}", find(i)) for i, p in prints.items()}
    assert set(map(tuple, near_copies.group_near_copies(docs).collect())) == expected
    kept = near_copies.drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({find(i) for i in prints})
    assert near_copies.group_near_copies(empty).count() == 0


def test_trie_join_finds_every_close_pair():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 300, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 50, (300, 5)).astype(np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ np.bitwise_xor.reduce(flips[:, :k], axis=1) for k in (2, 4, 5))]))
    found = set()
    for a, b in near_copies.trie_links(values, 13, 4):
        found |= {tuple(sorted(pair)) for pair in zip(a.tolist(), b.tolist())}
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    near &= values[:, None] >> np.uint64(51) == values >> np.uint64(51)
    assert found == {(i, j) for i, j in np.argwhere(near).tolist() if i < j}


def test_repeated_passages(docs, texts, empty, monkeypatch):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    expected = set()
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - 12):
            if first[tuple(own[at : at + 13])] < i:
                gone |= set(range(at, at + 13))
        expected.add((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    assert set(map(tuple, passages.remove_repeated_passages(docs).collect())) == expected
    assert passages.remove_repeated_passages(empty).count() == 0


def test_hot_anchors_give_the_same_segments():
    import pyarrow as pa

    found = made_up_texts(40, seed=9)
    chunk = pa.table({"doc_id": range(40), "text": [t or "" for t in found], "chunk": [0] * 40})
    segments = passages.ChunkSegments(chunk)
    keys, counts = segments.anchor_counts()
    segments.select(counts.astype(np.uint32))
    whole = {tuple(segments.hashes[segments.windows[i] :][:13]) for i in np.flatnonzero(segments.segment >= 0)}
    segments.select(np.where(counts > 1, 10_000, counts).astype(np.uint32))
    assert (segments.count == 1).all()
    single = {tuple(segments.hashes[segments.first[s] :][:13]) for s in segments.segment if s >= 0}
    assert single == whole


def test_fm_index_counts_occurrences():
    draw = np.random.default_rng(1)
    text = np.append(draw.integers(1, 6, 500), 0)
    index = passages.FMIndex(text, 5)
    patterns = draw.integers(1, 6, (200, 5))
    low, high = index.search(patterns)
    windows = np.lib.stride_tricks.sliding_window_view(text, 5)
    assert (high - low).tolist() == [(windows == p).all(1).sum() for p in patterns]


def test_language_scores(docs, texts, empty):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    singles = {i: Counter(w) for i, w in words.items()}
    pairs = {i: Counter(zip(w, w[1:])) for i, w in words.items()}
    all_singles, all_pairs = sum(singles.values(), Counter()), sum(pairs.values(), Counter())
    total = all_singles.total()
    for row in ngram_scores.score_documents(docs, order=2).collect():
        own, score = words[row.doc_id], 0.0
        for k, word in enumerate(own):
            single = max(all_singles[word] - singles[row.doc_id][word], 0.5) / total
            pair = (own[k - 1], word)
            both = all_pairs[pair] - pairs[row.doc_id][pair] if k else 0
            before = all_singles[own[k - 1]] - singles[row.doc_id][own[k - 1]] if k else 0
            score += np.log(both / before if both else single * (0.4 if k else 1))
        assert row.n_words == len(own)
        assert row.log_score == pytest.approx(score, abs=1e-6)
        assert (row.mean_log_score is None) == (not own)
    assert ngram_scores.score_documents(empty).count() == 0


@pytest.mark.parametrize("settings", [{}, {"order": 1}, {"order": 5}])
def test_language_scores_back_off_word_by_word(docs, texts, settings):
    order = settings.get("order", 3)
    words = {i: WORD.findall(t) for i, t in texts.items()}
    counts = {
        i: Counter(tuple(w[k : k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1))
        for i, w in words.items()
    }
    everywhere, total = sum(counts.values(), Counter()), sum(map(len, words.values()))
    for row in ngram_scores.score_documents(docs, **settings).collect():

        def others(gram):
            return everywhere[gram] - counts[row.doc_id][gram]

        def share(gram):
            if len(gram) == 1:
                return max(others(gram), 0.5) / total
            return others(gram) / others(gram[:-1]) if others(gram) else 0.4 * share(gram[1:])

        own = words[row.doc_id]
        score = sum(np.log(share(tuple(own[max(k - order + 1, 0) : k + 1]))) for k in range(len(own)))
        assert row.log_score == pytest.approx(score, abs=1e-6)


def test_common_pairs_in_a_senseless_order_score_lower(spark):
    # Invented texts: the last one has only pairs that the others have.
    rows = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    scores = {r.doc_id: r.log_score for r in ngram_scores.score_documents(docs).collect()}
    pairs = {r.doc_id: r.log_score for r in ngram_scores.score_documents(docs, order=2).collect()}
    assert scores[4] < pairs[4]


def test_ngrams_whose_parts_no_other_text_has_are_not_counted(spark):
    # Invented texts: only "a b c" is in two of them; "b c d", say, has a part that one text alone has.
    rows = ["a b c d e f g", "a b c", "h i j k"]
    chunk = pa.table({"text": rows})
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    chunks = docs.withColumn("chunk", F.lit(0).cast("long"))
    known = corpus_counts(chunks, 2, ngram_scores._counter([1, 2])).withColumn("round", F.lit(0)).toArrow()
    grams = ngram_scores.ChunkNgrams(chunk)
    grams.learn(known, 2)
    hashes, lasts = grams.shared([3])
    assert len(set(hashes.tolist())) == 1
    assert lasts[0].tolist() == [2, 9]


def test_toxicity_training_needs_little_more_memory_than_its_texts(monkeypatch):
    # Invented texts of random letters: nearly every word is new, which takes the most memory.
    draw = random.Random(5)
    rows = [(" ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(300)), i % 2) for i in range(600)]
    monkeypatch.setattr(toxicity.Network, "train", lambda *_: None)
    tracemalloc.start()
    try:
        toxicity.fit(rows)
        assert tracemalloc.get_traced_memory()[1] < 90e6
    finally:
        tracemalloc.stop()


def test_packed_token_files(docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    manifest = token_files.write_token_files(docs, f"{tmp_path}/a", tokenizer_file("word_bpe_49k.json"))
    start, expected = 0, []
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_files.read_token_files(manifest).collect()
    assert sorted(map(tuple, found)) == expected
    nothing = token_files.write_token_files(empty, f"{tmp_path}/b", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(nothing).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), 1001, bits) == ids).all()
    assert len(token_files.pack(ids, bits)) == -(-1001 * bits // 8)


def test_byte_pairs(docs, texts, empty):
    import tiktoken

    ranks = byte_pairs.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_pairs.BytePairEncoder(ranks)
    encoded = byte_pairs.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode_documents(encoded, tokenizer_file("byte_bpe_50k.tiktoken"))
    found = decoded.withColumn("ids_sha256", byte_pairs.ids_sha256("ids")).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.ids == ids
        assert row.text == texts[row.doc_id]
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert encoder.encode(texts[row.doc_id]).tolist() == ids
    assert byte_pairs.encode_documents(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_byte_pair_round_trip_digests_ids_and_texts(spark, small):
    ranks = byte_pairs.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoder = byte_pairs.BytePairEncoder(ranks)
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    expected = set()
    for doc_id, text in rows:
        ids = encoder.encode(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (ids.astype("<u4").tobytes(), (text or "").encode())]
        expected.add((doc_id, len(ids), *digests))
    found = jobs.byte_pair_round_trip(spark, small)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert set(map(tuple, found.collect())) == expected


def test_neighbours_join_to_the_encoding_of_both():
    ranks = byte_pairs.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoder, draw = byte_pairs.BytePairEncoder(ranks), random.Random(2)
    for letters in ("etaoin", "a", "ab", "0", "=-"):
        for _ in range(40):
            piece = "".join(draw.choices(letters, k=draw.randint(25, 300))).encode()
            assert encoder.reduce(piece) == encoder._merge(piece)


def test_archives(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "a\r\n\r\nb", "<p>é</p>", "\r\n" * 500, "z" * 100_000]
    pages = spark.createDataFrame(
        [(9 - i, f"http://x.example/ {i}\r\n" if i else None, h) for i, h in enumerate(html)],
        "page_id long, url string, html string",
    )
    found = web_archive.read_archives(web_archive.write_archives(pages, f"{tmp_path}/a")).collect()
    groups = defaultdict(list)
    for i, h in enumerate(html):
        groups[h or ""].append(9 - i)
    expected = set()
    for h, ids in groups.items():
        digest = base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        for i in ids:
            same = i == min(ids)
            expected.add((i, len(h.encode()), digest, "response" if same else "revisit", None if same else min(ids)))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert {tuple(r[name] for name in names) for r in found} == expected
    payloads = {r.page_id: bytes(r.payload) for r in found if r.record_type == "response"}
    assert payloads == {min(ids): h.encode() for h, ids in groups.items()}
    alone = web_archive.write_archives(pages, f"{tmp_path}/b", min_revisit_bytes=10)
    assert Counter(r.record_type for r in web_archive.read_archives(alone).collect()) == {"response": 8}
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), f"{tmp_path}/c")).count() == 0


def test_archives_from_elsewhere_can_be_read(spark, tmp_path):
    # Made-up records as other writers lay them out.
    def member(kind, media, block, *more):
        fields = [f"WARC-Type: {kind}", f"Content-Type: {media}", f"Content-Length: {len(block)}", *more]
        return gzip.compress("\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n"
    members = [
        member("warcinfo", "application/warc-fields", b"software: none\r\n\r\nx"),
        member("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: x.example\r\n\r\n"),
        member("response", "application/http; msgtype=response", http + b"<p>hi</p>", "WARC-Record-ID: <urn:1>"),
        member("revisit", "application/http; msgtype=response", http, "WARC-Refers-To: <urn:1>"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    manifest = spark.createDataFrame([(f"{tmp_path}/a.warc.gz",)], "path string")
    info, request, response, revisit = web_archive.read_archives(manifest).collect()
    assert (info.record_type, bytes(info.payload), info.page_id) == ("warcinfo", b"software: none\r\n\r\nx", None)
    assert (request.record_type, request.payload_bytes) == ("request", 0)
    assert (bytes(response.payload), response.payload_bytes, response.record_id) == (b"<p>hi</p>", 9, "<urn:1>")
    assert response.payload_digest == base64.b32encode(hashlib.sha1(b"<p>hi</p>").digest()).decode()
    assert (revisit.payload, revisit.payload_bytes, revisit.refers_to_record) == (None, None, "<urn:1>")


def test_damaged_archives_are_refused():
    good = web_archive.record_bytes(1, "http://x.example/", b"payload", None, False)
    assert [r.http[1] for r in web_archive.read_records(io.BytesIO(good + good))] == [b"payload"] * 2
    # Deliberately broken copies of the record above.
    body = zlib.decompress(good, 31)
    for broken in (body.replace(b"payload", b"pAyload"), body[:-6], b"HTTP" + body):
        with pytest.raises(web_archive.BadRecord):
            pack = zlib.compressobj(wbits=31)
            list(web_archive.read_records(io.BytesIO(pack.compress(broken) + pack.flush())))
    with pytest.raises(web_archive.BadRecord):
        list(web_archive.read_records(io.BytesIO(good[:-12])))


def test_source_mix(docs, texts, empty, spark):
    found = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    total, by_source = sum(r["size"] for r in found), defaultdict(list)
    for r in found:
        assert r["size"] == len(WORD.findall(texts[r.doc_id]))
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == sum(r.passes)
        by_source[r.source].append(r)
    targets = {s: rows[0].target for s, rows in by_source.items()}
    assert sum(targets.values()) == pytest.approx(total)
    level = max(targets[s] / w for s, w in (("a", 5), ("b", 2), ("é", 1), (None, 5)))
    for source, weight in (("a", 5), ("b", 2), ("é", 1), (None, 5)):
        rows = by_source[source]
        assert rows[0].source_size == sum(r["size"] for r in rows)
        assert targets[source] == pytest.approx(min(3 * rows[0].source_size, weight * level))
        assert sum(r.taken for r in rows) == pytest.approx(targets[source], abs=8)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}
    assert mixing.mix_sources(empty).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == {r.doc_id: r.taken for r in found if r.taken}


def test_every_stretch_of_the_mix_is_close_to_the_targets(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "substr('aaaabbbccd', id % 10 + 1, 1) AS source", "'w w' AS text")
    found = mixing.mix_sources(docs, block_words=8).collect()
    targets = {r.source: r.target for r in found}
    for tenth in range(10):
        words = Counter()
        for r in found:
            for n, place in zip(r.passes, r.places):
                words[r.source] += n * (int(place * 10) == tenth)
        for source, target in targets.items():
            assert words[source] == pytest.approx(target / 10, abs=4 * 8)
    mixed = mixing.mixed_documents(docs, block_words=8)
    order = {(r.doc_id, round(place, 9)) for r in found for place in r.places}
    first = [r.doc_id for r in mixed.where(F.spark_partition_id() == 0).collect()]
    wanted = sorted((place, doc_id) for doc_id, place in order if place < 1 / 8)
    assert len(first) == len(wanted) and set(first[:50]) <= {doc_id for _, doc_id in wanted[:60]}


def test_stages_tell_rows_of_repeated_and_missing_ids_apart(spark):
    near = " ".join(f"w{i}" for i in range(300))
    rows = [(1, near, 1), (1, near, 2), (None, near, 3), (None, "", 4), (None, " ", 5), (1, "other words here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    kept = {r.row for r in near_copies.drop_near_copies(docs).collect()}
    assert len(kept) == 3 and len(kept & {1, 2}) == len(kept & {4, 5}) == len(kept & {6}) == 1
    # "grumpf" stands for an insult.
    model = toxicity.fit([("grumpf you all " * 5, 1), ("good day to you " * 5, 0)] * 100)
    rows = [(1, "grumpf you all", 1), (1, "good day to you", 2), (None, "grumpf you all", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    cleaned = toxicity.drop_toxic(docs, model)
    assert cleaned.columns == docs.columns and {r.score for r in cleaned.collect()} == {2, 4}
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_texts_about_cookies_and_javascript_stay(spark):
    prose = "In JavaScript the loop runs until the list of cookies is empty, and then it starts again. " * 8
    page = "She gave her son a cookie.\nPlease enable JavaScript to view this page.\nWe use cookies.\n" + prose
    (found,) = line_rules.judge_lines(spark.createDataFrame([(1, page)], "doc_id long, text string")).collect()
    assert "enable" not in found.clean_text and "We use" not in found.clean_text
    assert "In JavaScript" in found.clean_text and "her son a cookie" in found.clean_text


def test_mix_of_repeated_and_missing_ids(spark):
    rows = [(1, "s", "a b"), (1, "s", "a b"), (1, "s", "c"), (None, "s", "d e"), (None, "s", "f"), (2, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    mixed = mixing.mixed_documents(docs).collect()
    assert Counter(map(tuple, mixed)) == Counter(row for row in rows if row[2])


def test_tiny_sources_reach_their_targets_beside_a_huge_one(spark):
    huge = spark.range(3000).selectExpr("id AS doc_id", "'a' AS source", "repeat('w ', 20000) AS text")
    tiny = spark.createDataFrame([(-1, "b", "x " * 7), (-2, "c", "y"), (-3, "c", "z z")], huge.schema)
    found = mixing.mix_sources(huge.union(tiny)).groupBy("source", "target").sum("taken").collect()
    assert {r.source: r[2] for r in found} == {"a": 60_000_010 - 30, "b": 21, "c": 9}
    for r in found:
        assert r[2] == pytest.approx(r.target, abs=0.5)


def test_line_rules(docs, texts, empty, spark):
    for r in line_rules.judge_lines(docs).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            covered |= set(range(i, i + 3)) if times[window] > 1 else set()
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(text.count(s) for s in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)
    assert line_rules.judge_lines(empty).count() == 0


def test_lines_fail_one_by_one(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    junk = ["Home", "We use cookies on this site.", "a | b | c | d | e", " ".join("xyzuv" for _ in range(90))]
    rows = [(1, "\n".join([prose, *junk[:3], prose])), (2, "\n".join([prose, junk[3], "Read on."]))]
    found = {r.doc_id: r for r in line_rules.judge_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].clean_text == prose and not found[1].kept
    assert found[2].clean_text == f"{prose}\nRead on."


def test_toxicity_learns_and_scores_every_window(spark):
    draw = random.Random(4)
    # Made-up words; "grumpf" stands for an insult.
    common = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(200)]

    def text(toxic: bool, size: int = 120) -> str:
        words = draw.choices(common, k=size)
        if toxic:
            words[draw.randrange(size)] = draw.choice(["grumpf!", "Grumpfen", "grumpf"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs, labels)
    new = [(i, text(i % 2 == 0, 2000)) for i in range(40)] + [(98, None), (99, " ")]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model)
    found = {r.doc_id: r for r in scored.collect()}
    assert sum(found[i].predicted == (i % 2 == 0) for i in range(40)) >= 37
    assert found[98].predicted == found[99].predicted == 0
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert toxicity.fit([]).scores(np.empty(0, np.uint32), np.array([0, 0]))[0] < 0.3


def test_network_gradients():
    draw = np.random.default_rng(0)
    network = toxicity.Network.fresh()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, there = draw.normal(size=(6, 4, 3)), np.arange(6)[:, None] < [6, 3, 1, 5]
    trace: dict = {}
    network.forward(x, there, trace)
    slopes = network.gradients(x, there, np.ones(4), trace)
    for name, weight in network.weights.items():
        flat, step = weight.reshape(-1), 1e-3
        for at in range(0, len(flat), 7):
            flat[at] += step
            up = network.forward(x, there).sum()
            flat[at] -= 2 * step
            down = network.forward(x, there).sum()
            flat[at] += step
            assert (up - down) / (2 * step) == pytest.approx(slopes[name].reshape(-1)[at], abs=2e-3)


def test_menus_and_page_fragments_go_and_texts_stay(spark):
    # Invented pages.
    clutter = [
        "Home | Products | About us | Contact",
        "Home About Contact Products Blog Careers",
        "Skip to content",
        "Read more",
        "Copyright 2024 Example Inc",
        "Garden chairs",
        "Winter offers",
        "Spare parts",
    ]
    prose = [
        "A short history of bridges",
        "By Ann Example",
        "The first bridges were fallen trees.",
        "Home is where we read more about them, and a line that was wrapped here",
        "goes on below.",
        "What a builder needs:",
        "- rope",
        "2. timber",
        "* stone",
        "News",
        "Copyright law does not cover bridges.",
    ]
    pages = [clutter, prose, prose + clutter, clutter + ["Best sellers"] + prose]
    docs = spark.createDataFrame([(i, "\n".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    clean = {r.doc_id: r.clean_text.split("\n") for r in line_rules.judge_lines(docs).collect()}
    assert clean[0] == [""]
    assert clean[1] == clean[2] == prose
    assert set(clean[3]) >= set(prose) and not set(clean[3]) & set(clutter)
