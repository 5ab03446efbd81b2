"""Phrase mining, token alignment and chat windows against plain Python, on
small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import alignment
from strata.llm.alignment import align_vocabularies, with_figures
from strata.llm.chat import escape, escape_role, format_conversations, read_conversations, unescape, unescape_role
from strata.llm.collocations import mine_collocations
from strata.llm.packing import pack_documents
from strata.llm.subwords import shared_encoder, tokenizer_file

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def phrases_by_hand(rows, least, top):
    found, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            found.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p for p, n in found.items() if len(p) > 2 and n >= least}
    inside = {(p[0], *part) for p in often for part in (p[1:-1], p[2:]) if found[p] >= found[p[0], *part]}
    out = set()
    for lang in sizes:
        scored = []
        for p in often - inside:
            if p[0] == lang:
                cuts = [(found[p[:k]], found[lang, *p[k:]]) for k in range(2, len(p))]
                score, _, left, right = min((1000 * found[p] * sizes[lang] // (a * b), k, a, b) for k, (a, b) in enumerate(cuts))
                scored.append((-score, -found[p], " ".join(p[1:]).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_phrases_match_a_full_count(spark):
    rng = random.Random(8)
    words = "Ash bay ÇA da'i e e fo".split()
    rows = [(rng.choice(["x", "y", None]), "".join(rng.choice(words) + rng.choice("     \t,\n") for _ in range(60))) for _ in range(150)]
    # A phrase of one text only, which a sample is likely to miss, and empty ones.
    rows += [("x", "only here we say this " * 40), ("x", None), ("z", ""), ("z", " ., ")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for least in (12, 100):
        assert {tuple(r) for r in mine_collocations(docs, least, 50).collect()} == phrases_by_hand(rows, least, 50)
    assert mine_collocations(docs.limit(0), 2).collect() == []


def test_alignment_matches_whole_texts(spark):
    texts = ["", None, " ", "a", "a ", " a  b", "x\n y", "\n\n  z\t\tq", "don't <|endoftext|> 12345", "x" * 3000, "▁a", "é ü 漢字 😀",
             "a\r\nb", "a\x1cb \x85 c", "a b 　c", "a", "the the the"]
    first, second = Tokenizer.from_file(tokenizer_file(BYTES)), SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    first.encode_special_tokens = True
    linked, per_text = Counter(), []
    for text in texts:
        if not text or "▁" in text:
            per_text.append(None)
            continue
        encoded = first.encode(" " + text, add_special_tokens=False)
        data = (" " + text).encode()
        # Byte-level tokens have one character for each byte.
        a = [(i, len(first.id_to_token(i))) for i in encoded.ids]
        b = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
        assert sum(n for _, n in a) == sum(n for _, n in b) == len(data)
        owner_a, owner_b = [k for k, (_, n) in enumerate(a) for _ in range(n)], [k for k, (_, n) in enumerate(b) for _ in range(n)]
        links = [(a[x][0], b[y][0]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        ends = [i for i in range(1, len(data) + 1) if i == len(data) or (owner_a[i] != owner_a[i - 1] and owner_b[i] != owner_b[i - 1])]
        groups, begin = [], 0
        for end in ends:
            own = [",".join(str(tokens[k][0]) for k in sorted(set(owner[begin:end]))) for tokens, owner in ((a, owner_a), (b, owner_b))]
            groups.append("|".join(own))
            begin = end
        linked.update(links)
        per_text.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = {b: max(n for (_, other), n in linked.items() if other == b) for _, b in linked}
    want = {(i, 0, 0, 0, 0, 0, 0, "") if own is None else (
        i, *own[:3], len(own[3]), sum(linked[p] == highest[p[1]] for p in own[3]), sum(linked[p] for p in own[3]), own[4])
        for i, own in enumerate(per_text)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = align_vocabularies(docs, tokenizer_file(BYTES), tokenizer_file(PIECES)).collect()
    assert {tuple(r) for r in got} == want
    assert align_vocabularies(docs.limit(0), tokenizer_file(BYTES), tokenizer_file(PIECES)).collect() == []


def test_pairs_meet_their_postings_in_a_shuffle(spark):
    a, b, c = (1 << 32) + 5, (2 << 32) + 5, (1 << 32) + 6
    pairs = spark.createDataFrame([(a, 3), (b, 4), (c, 1)], "pair long, links long")
    posted = spark.createDataFrame([(0, a, 0), (1, a, 1), (1, b, 0), (2, c, 0)], "block long, pair long, digit int").selectExpr(
        "*", "CAST('' AS BINARY) AS members", "false AS dense")
    found = with_figures(posted, pairs)
    assert {(r.block, r.digit, r.links, r.best) for r in found.collect()} == {
        (0, 0, 3, False), (1, 1, 3, False), (1, 0, 4, True), (2, 0, 1, True)}
    # Only the one row per second token goes to every task.
    plan = found._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("SortMergeJoin") == 1 and final.count("BroadcastHashJoin") == 1


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|", "<\\\\|x<|", "a\nb%0A", "%25"])
def test_signs_are_escaped_reversibly(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)
    assert unescape_role(escape_role(text)) == text and "\n" not in escape_role(text)


@pytest.mark.parametrize("length,history", [(64, 16), (300, 80), (2048, 512)])
def test_chat_windows_hold_every_turn_once(spark, length, history):
    rng = random.Random(4)
    # Made-up turns, one of them far longer than a window.
    turns = [(7, 0, "system", "be <|brief|>")] + [
        (7, i, rng.choice(["user", "assistant"]), "word " * rng.randrange(0, 60) + rng.choice(["", "<|im_end|>\n", "<\\\\|x"]))
        for i in range(1, 1500)]
    turns += [(8, 0, "user", "hello"), (8, 1, "assistant", "long " * 5000), (9, 0, None, None), (9, 1, "a\nb", "x"), (9, 1, "a\nb", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = format_conversations(df, tokenizer_file(BYTES), length, history)
    want = set()
    for conversation in (7, 8, 9):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conversation]
        said, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        want.add((conversation, len(own), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    assert {tuple(r)[:5] for r in read_conversations(formatted).collect()} == want
    for window in formatted.collect():
        encoder = shared_encoder(tokenizer_file(BYTES))
        new = window.text.count("<|im_start|>") - window.repeated
        assert new == 1 or len(encoder._ids(window.text)) <= length
        assert window.conv_id != 7 or window.text.startswith("<|im_start|>system\n")
    assert read_conversations(format_conversations(df.limit(0), tokenizer_file(BYTES))).collect() == []


def test_packing_hands_python_few_texts_at_once(spark, monkeypatch):
    from strata.llm import packing

    name, stored = "spark.sql.execution.arrow.maxRecordsPerBatch", packing.materialized
    before, sizes = spark.conf.get(name), []

    def sizes_seen(pieces):
        rows = spark.range(0, 2500, 1, 1).mapInArrow(
            lambda batches: (pa.record_batch({"id": [batch.num_rows]}) for batch in batches), "id long")
        sizes.extend(r.id for r in rows.collect())
        return stored(pieces)

    monkeypatch.setattr(packing, "materialized", sizes_seen)
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file(BYTES)).count() == 2
    assert sizes == [1000, 1000, 500]
    assert spark.conf.get(name) == before


def test_words_in_use_are_aligned_once(monkeypatch):
    monkeypatch.setattr(alignment, "WORDS_KEPT", 3)
    own = alignment.Aligner(tokenizer_file(BYTES), tokenizer_file(PIECES))
    align, aligned = own._align, Counter()

    def counted(text, a, b):
        aligned[text] += 1
        return align(text, a, b)

    monkeypatch.setattr(own, "_align", counted)
    for letter in "abcdefgh":
        own.learn({" the", f" {letter}x", f" {letter}y"})
    assert aligned[b" the"] == 1
