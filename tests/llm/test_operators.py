"""Corpus operators on small made-up rows, against plain Python."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from strata.llm.content_sort import mark_copies
from strata.llm.hashing import string_hashes, word_hashes
from strata.llm.lm_scores import fit_model, stored_ids
from strata.llm.packing import pack_documents, plan_sequences
from strata.llm.parity_join import near_duplicates
from strata.llm.passages import remove_repeats
from strata.llm.pieces import decode_documents, encode_documents, encode_texts, prepared, vocabulary
from strata.llm.posting_lists import search_neighbours
from strata.llm.quality import NeighbourVotes, score_quality, term_shares
from strata.llm.subwords import SubwordEncoder, tokenizer_file
from strata.llm.token_blocks import pack_ids, unpack_ids
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.url_reputation import Rule, judge_urls

ODD = ["", None, "one", "  two  spaces\n\n", "don't. it's — über ×3", "x" * 5000, "a b c d e f"]
WORDS = "stone river cloud amber field moss ridge fern lake dune pine gorge".split()


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def test_block_format_round_trip():
    rng = np.random.default_rng(5)
    for count in (0, 1, 127, 128, 1000):
        ids = rng.integers(0, 300, count, dtype=np.uint32)
        ids[::31] = 2**32 - 1
        packed = pack_ids(ids)
        assert (unpack_ids(packed) == ids).all()
        assert (unpack_ids(packed, 100, 200) == ids[100:200]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_librarys_own(name):
    encoder = SubwordEncoder(tokenizer_file(name))
    ids, ends = encoder.encode(pa.array(ODD))
    for text, a, b in zip(ODD, ends, ends[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_patterned_words_have_their_own_hashes():
    # A pattern and its inverse, which sums of powers modulo 2^64 can't tell apart.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    inverse = pattern.translate(str.maketrans("ab", "ba"))
    values = [w[:n] for w in (pattern, inverse) for n in (*range(1, 80), 1024, 2048)]
    assert len(set(string_hashes(pa.array([*values, ""])).tolist())) == len(values) + 1
    joined = pa.array([f"x {pattern}", inverse.upper(), pattern])
    words, upto = word_hashes(joined)
    assert upto.tolist() == [0, 2, 3, 4] and words[1] == words[3] != words[2]
    encoder = SubwordEncoder(tokenizer_file("word_bpe_49k.json"))
    ids, ends = encoder.encode(pa.array([pattern, inverse]))
    for text, a, b in zip((pattern, inverse), ends, ends[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files(spark, tmp_path):
    path, name = str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json")
    write_token_files(texts(spark, ODD), path, name, end_id=1)
    tokenizer, start = SubwordEncoder(name).tokenizer, 0
    for row, text in zip(read_token_files(spark, path).orderBy("doc_id").collect(), ODD, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_largest_id_of_equal_texts_stays(spark):
    docs = texts(spark, ["a", "b", "a", None, "", "A"] + ["hot"] * 200)
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()}
    assert rows[0] == (2, 2, False) and rows[2] == (2, 2, True) and rows[3] == (4, 2, False)
    assert rows[5] == (5, 1, True) and rows[6] == (205, 200, False) and len(rows) == 206
    assert mark_copies(docs.limit(0)).count() == 0


def near_groups(values: list[str | None]) -> dict[int, tuple[int, int]]:
    """Set sizes and components by comparing all pairs of texts."""
    words = [(v or "").lower().split() for v in values]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    first = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = [low if x == high else x for x in first]
    return {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    values = ["", None, "one two", "ONE two"]
    for _ in range(12):
        base = [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(rng.choice((9, 40, 150)))]
        for edits in range(6):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit"
            values.append(" ".join(copy))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(texts(spark, values)).collect()}
    assert found == near_groups(values)


def test_short_texts_with_a_common_passage_match_all_pairs(spark):
    """Small sets leave bands empty, and more so without common shingles."""
    rng = random.Random(12)
    passage = [f"notice{i}" for i in range(12)]
    values = []
    for _ in range(90):
        base = [rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(rng.randrange(4, 14))]
        base = [passage + base, base, base + passage, passage[: rng.randrange(8, 13)]][rng.randrange(4)]
        values += [" ".join(base), " ".join([*base, "more"]), " ".join(base[1:]), " ".join([*base[:-1], "end", "of", "it"])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(texts(spark, values)).collect()}
    assert found == near_groups(values)


def test_a_large_group_of_borderline_copies_matches_all_pairs(spark):
    """Members of the group are about 0.8 alike, on either side of the limit."""
    rng = random.Random(21)
    base = [rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(120)]
    values = []
    for _ in range(400):
        copy = base[:]
        for at in rng.sample(range(120), rng.randrange(1, 5)):
            copy[at] = f"edit{rng.randrange(10**6)}"
        values.append(" ".join(copy))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(texts(spark, values)).collect()}
    assert found == near_groups(values)


def test_passages_stay_in_the_first_document(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(n))
    passage, own = text(80), [text(60) for _ in range(3)]
    docs = texts(spark, [f"{own[0]} {passage}", f"{own[1]} é {passage} {own[2]}", None, own[2][:40]])
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert rows[0].text == f"{own[0]} {passage}" and rows[2].text is None and rows[3].removed == []
    assert own[1] in rows[1].text and own[2] in rows[1].text and len(rows[1].text.split()) < 150
    original = f"{own[1]} é {passage} {own[2]}"
    assert all(original[s.begin : s.stop] in passage for s in rows[1].removed)


def test_all_repeated_windows_are_cut(spark):
    rng = random.Random(8)
    text = lambda n: [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n)]
    shared = text(200)
    docs = [text(30) + shared[i : i + n] + text(20) for i, n in [(0, 200), (3, 25), (50, 24), (90, 23), (100, 60)]]
    docs += [["same"] * 70, text(9) + ["same"] * 40 + text(9)]
    seen: dict[tuple, tuple] = {}
    kept = []
    for d, words in enumerate(docs):
        gone: set[int] = set()
        for i in range(len(words) - 23):
            first = seen.setdefault(tuple(words[i : i + 24]), (d, i))
            if first[0] < d or first[1] + 24 <= i:
                gone.update(range(i, i + 24))
        kept.append([w for i, w in enumerate(words) if i not in gone])
    assert [len(a) - len(b) for a, b in zip(docs, kept)] == [0, 25, 24, 0, 60, 46, 40]
    found = {r.doc_id: r.text.split() for r in remove_repeats(texts(spark, [" ".join(d) for d in docs])).collect()}
    assert [found[i] for i in range(len(docs))] == kept


def test_known_short_phrases_in_a_new_order_stay(spark):
    rng = random.Random(9)
    phrases = [" ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(6)) for _ in range(30)]
    # Line ends around the phrases, so that each is also a line of its own.
    docs = [f"first {i}\n{phrase}\nlast {i}" for i, phrase in enumerate(phrases)] + ["\n".join(phrases)]
    assert {r.doc_id: r.text for r in remove_repeats(texts(spark, docs)).collect()} == dict(enumerate(docs))


def test_packing_fills_sequences_without_gaps(spark):
    rng = np.random.default_rng(2)
    histogram = np.bincount(rng.integers(1, 65, 3000), minlength=65)
    plan = plan_sequences(histogram, 64)
    held = sum(np.bincount(c, minlength=65) * n for c, n in plan)
    assert (held == histogram).all() and max(sum(c) for c, _ in plan) <= 64
    assert sum(n for _, n in plan) <= 1.02 * (histogram * np.arange(65)).sum() / 64 + 1
    by_sequence: dict[int, list] = {}
    for r in pack_documents(texts(spark, ODD * 3), tokenizer_file("byte_bpe_50k.json"), size=64).collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in by_sequence.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and sum(spans[-1]) <= 64


def test_votes_separate_ways_of_writing(spark):
    plain = [" ".join(WORDS[i % 5 : i % 5 + 6]) for i in range(40)]
    loud = [p.upper().replace(" ", "!! ") for p in plain]
    model = NeighbourVotes.fit(term_shares(pa.array(plain[:30] + loud[:30])), np.repeat([1, 0], 30))
    docs = texts(spark, [plain[35], loud[35], "", None]).withColumnRenamed("doc_id", "id")
    scores = {r.id: r.score for r in score_quality(docs, model).collect()}
    assert scores[0] > 0.8 > 0.2 > scores[1] and 0 <= scores[2] == scores[3] <= 1


def test_neighbours_and_ties(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((300, 8))
    points[100:140] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    found = search_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), query_every=20, count=5, per_list=50)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    hits = 0
    for q in range(0, 300, 20):
        scores = np.round(points @ points[q], 9)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        hits += len(set(order) & {got[q, k] for k in range(1, 6)})
    assert hits >= 0.9 * 75


@pytest.mark.parametrize("scale", [1e-7, 1e7])
def test_neighbours_do_not_depend_on_scale(spark, scale):
    points = np.random.default_rng(9).standard_normal((400, 16))
    search = lambda p: search_neighbours(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(p)], "vec_id long, embedding array<double>"), query_every=20, count=10, per_list=500
    )
    found = {(r.query_id, r["rank"]): r.vec_id for r in search(points * scale).collect()}
    for q in range(0, 400, 20):
        order = [int(i) for i in np.argsort(-(points @ points[q])) if i != q][:10]
        assert [found[q, k] for k in range(1, 11)] == order


def test_an_outlier_among_equal_vectors_has_neighbours(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(1, 400)] + [(0, [-3.0, 1.0, 0.5])]
    found = search_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), query_every=500, per_list=50)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == list(range(1, 21))


def test_recall_holds_with_many_more_lists_than_probes(spark):
    points = np.random.default_rng(6).standard_normal((4000, 24))
    docs = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for r in search_neighbours(docs, query_every=40, count=10, per_list=10, probes=8, measured_queries=50).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 4000, 40):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.95 * 1000


def test_pieces_are_the_vocabularys_own():
    name = tokenizer_file("piece_bpe_32k.model")
    pieces, library = vocabulary(name), SentencePieceProcessor(model_file=name)
    rng = random.Random(3)
    made_up = ["".join(rng.choices("abeinorst  \n.é漢▁", k=n)) for n in range(1, 300)]
    long_words = ["".join(rng.choices("aehinorst", k=n)) for n in range(60, 90)]
    for text in [*ODD, *made_up, *long_words, "unbelievable internationalisation of the   weather stations"]:
        text = text or ""
        [(ids, score)] = encode_texts(pieces, [text])
        assert ids.tolist() == library.encode(text)
        assert pieces.decode(ids)[1:].decode() == text.replace("▁", " ")
        parts = pieces.encode(list(pieces.chunks(prepared(text), 10)))
        assert [i for part, _ in parts for i in part.tolist()] == ids.tolist()
        assert sum(s for _, s in parts) == pytest.approx(score)


def test_long_documents_are_encoded_like_short_ones(spark):
    name, values = tokenizer_file("piece_bpe_32k.model"), ODD + [" ".join(ODD[4:]) * 3, "word  " * 300]
    docs = texts(spark, values).unionByName(spark.createDataFrame([(None, "lost " * 50), (4, ODD[4])], "doc_id long, text string"))
    order = lambda rows: sorted((r.doc_id or -1, round(r.score, 6), r.exact, r.n_pieces, r.ids_crc32) for r in rows)
    whole = order(encode_documents(docs, name).collect())
    assert order(encode_documents(docs, name, chunk_bytes=64).collect()) == whole
    assert len(whole) == len(values) + 2 and all(row[2] for row in whole)


def test_documents_come_back_from_their_ids(spark):
    name = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=name)
    for chunk_bytes in (64, 1 << 15):
        encoded = encode_documents(texts(spark, ODD), name, chunk_bytes)
        assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(text or "") for i, text in enumerate(ODD)}
        assert {r.doc_id: r.text for r in decode_documents(encoded, name).collect()} == {i: text or "" for i, text in enumerate(ODD)}


def test_hosts_with_many_bad_pages_are_blocked(spark):
    urls = [(i, f"http://{'bad' if i % 2 else 'good'}.site{i % 7}.org/p{i}") for i in range(700)]
    urls += [(1000, None), (1001, "no scheme"), (1002, "https://BAD.Example.com/en/x?q#f")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    outcomes = spark.createDataFrame([(i, 1 - i % 2) for i in range(700)], "id long, good int")
    rows = {r.id: r for r in judge_urls(pages, outcomes, [Rule("com/", "allow"), Rule("example.com/en/", "block")]).collect()}
    assert rows[1].verdict == "block" and rows[2].verdict == "allow" and rows[1000].host == rows[1001].host == ""
    assert (rows[1002].host, rows[1002].path, rows[1002].rule) == ("bad.example.com", "/en/x", "example.com/en/")


def test_the_language_model_learns_from_all_of_every_training_text(spark):
    words = random.Random(5)
    values = [" ".join(words.choice(["red", "green", "blue", "seven", "eight"]) for _ in range(n)) for n in (900, 3, 700, 40, 1200)]
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, text, i == 4) for i, text in enumerate(values)] + [(5, None, False)], "doc_id long, text string, held_out boolean")
    model = fit_model(stored_ids(docs, path, 49407), path)
    sizes = np.diff(SubwordEncoder(path).encode(pa.array(values[:4]))[1]) + 1
    assert sizes.max() > 512
    assert model.trained == sum(-(-n // 24) for n in sizes) + 1
