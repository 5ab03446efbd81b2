"""How the tokens of two vocabularies line up, and which pairs go together.

Token pairs that share bytes of a text are links. They are kept as an inverted
index: for every pair, compressed bitmaps of the documents that link it, one per
binary digit of the number of links in a document. Merging a pair's bitmaps and
counting their bits gives its documents and links in the whole corpus. Each
posting then carries its pair's figures back to the documents it lists.

Neither vocabulary joins a space or line break to the word before it, so texts
are aligned by their distinct words.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch
from strata.llm.token_files import byte_batches

#: White space with the word after it. Other white space than spaces and line
#: breaks stays with the word before.
WORDS = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
WORDS_KEPT = 200_000
TEXTS_AT_ONCE = 250
BATCH_BYTES = 8 << 20
NO_TOKENS = (b"", 0, b"")
#: Documents of one block, by their place in it, and the postings of its pairs.
INDEXED = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pair long, digit int, documents int, members binary, dense boolean")
SCORED = "block long, place int, n_best long, count_sum long"


class Aligner:
    """Aligns words between a byte-level vocabulary (A, a ``tokenizers`` file)
    and a SentencePiece model (B). A pair is A's id times ``2**32`` plus B's."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(first)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write each byte as a character of its own.
        byte_of = {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        for code in [*range(0x80), *range(0x80, 0x800, 0x40), *range(0x80, 0xC0), 0x800, *range(0x1000, 0x10000, 0x1000), 0x10000,
                     *range(0x40000, 0x110000, 0x40000)]:
            if not 0xD800 <= code < 0xE000:
                for byte, sign in zip(chr(code).encode(), level.pre_tokenize_str(chr(code))[0][0]):
                    byte_of[sign] = byte
        self.a_bytes = {i: bytes(map(byte_of.get, token)) for token, i in self.a.get_vocab().items()
                        if all(sign in byte_of for sign in token)}
        self.b = SentencePieceProcessor(model_file=second)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.words: dict[str, tuple[bytes, int, bytes] | None] = {}
        self.earlier = self.words

    def learn(self, words: set[str]) -> None:
        """Aligns words that are not known yet. When the store is full, the words
        in it stay known until it is full again, and longer if they are used."""
        if len(self.words) > WORDS_KEPT:
            self.earlier, self.words = self.words, {}
        new = words.difference(self.words)
        used = new.intersection(self.earlier)
        self.words.update(zip(used, map(self.earlier.__getitem__, used)))
        new = list(new - used)
        firsts = self.a.encode_batch_fast(new, add_special_tokens=False)
        # B puts a space in front of what it encodes; words that begin with one have it already.
        seconds = self.b.encode([word[1:] if word[0] == " " else word for word in new], num_threads=1)
        for word, first, second in zip(new, firsts, seconds):
            if word == " ":
                second = [self.b.piece_to_id("▁")]
            if word[0] != " " and second and self.b_bytes[second[0]] == b" ":
                second = second[1:]
            self.words[word] = self._align(word.encode(), first.ids, second)

    def _align(self, text: bytes, a: list[int], b: list[int]) -> tuple[bytes, int, bytes] | None:
        """Groups as text, the numbers of tokens (A's plus ``2**32`` times B's),
        and all linked pairs; None where the tokens' bytes aren't the text."""
        a_parts, b_parts = [self.a_bytes.get(i, b"") for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != text or b"".join(b_parts) != text:
            return None
        if len(a) == 1 or len(b) == 1:
            links = [(i << 32) + j for i in a for j in b]
            group = ",".join(map(str, a)) + "|" + ",".join(map(str, b))
            return group.encode(), len(a) + (len(b) << 32), array("q", links).tobytes()
        groups, links, i, j = "", [(a[0] << 32) + b[0]], 0, 0
        own_a, own_b = str(a[0]), str(b[0])
        end_a, end_b = len(a_parts[0]), len(b_parts[0])
        while True:
            if end_a < end_b:
                i += 1
                end_a += len(a_parts[i])
                own_a += f",{a[i]}"
            elif end_a > end_b:
                j += 1
                end_b += len(b_parts[j])
                own_b += f",{b[j]}"
            else:
                groups += f"{own_a}|{own_b}"
                i, j = i + 1, j + 1
                if i == len(a):
                    break
                groups += ";"
                own_a, own_b = str(a[i]), str(b[j])
                end_a, end_b = end_a + len(a_parts[i]), end_b + len(b_parts[j])
            links.append((a[i] << 32) + b[j])
        return groups.encode(), len(a) + (len(b) << 32), array("q", links).tobytes()

    def align(self, texts: list[str | None]) -> Iterator[tuple[bytes, int, bytes]]:
        """Groups, numbers of tokens and links of every text."""
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            parts = [WORDS.findall(" " + text) if text else [] for text in texts[begin : begin + TEXTS_AT_ONCE]]
            self.learn(set().union(*parts))
            for own in parts:
                found = list(map(self.words.__getitem__, own))
                if not found or None in found:
                    yield NO_TOKENS
                else:
                    yield b";".join(map(itemgetter(0), found)), sum(map(itemgetter(1), found)), b"".join(map(itemgetter(2), found))


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def postings(links: list[bytes]) -> dict[str, pa.Array]:
    """The inverted index of one block, given each document's links. Members are
    two-byte places, or a bitmap where that takes less room."""
    flat = np.frombuffer(b"".join(links), np.int64)
    places = np.repeat(np.arange(len(links)), [len(own) // 8 for own in links])
    pairs, codes = np.unique(flat, return_inverse=True)
    both, times = np.unique(codes * len(links) + places, return_counts=True)
    code, place = both // len(links), both % len(links)
    out = {name: [] for name in ("pair", "digit", "documents", "members", "dense")}
    for digit in range(int(times.max(initial=0)).bit_length()):
        here = np.flatnonzero(times >> digit & 1)
        own, members = code[here], place[here].astype("<u2")
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        ends = np.append(begins[1:], len(own))
        dense = (ends - begins) * 16 > len(links)
        raw = members.tobytes()
        stored = [raw[2 * a : 2 * b] for a, b in zip(begins.tolist(), ends.tolist())]
        for i in np.flatnonzero(dense):
            bits = np.zeros(len(links), np.uint8)
            bits[members[begins[i] : ends[i]]] = 1
            stored[i] = np.packbits(bits).tobytes()
        out["pair"].append(pairs[own[begins]])
        out["digit"].append(np.full(len(begins), digit, np.int32))
        out["documents"].append((ends - begins).astype(np.int32))
        out["members"].extend(stored)
        out["dense"].append(dense)
    return {name: pa.array(values, pa.binary()) if name == "members" else pa.array(np.concatenate(values) if values else [])
            for name, values in out.items()}


class Scores:
    """Sums over the postings of one block, by document."""

    def __init__(self, block: int):
        self.block = block
        self.best, self.total = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def add(self, members: list[bytes], dense: np.ndarray, weight: np.ndarray, links: np.ndarray, best: np.ndarray) -> None:
        sparse = np.flatnonzero(~dense)
        places = np.frombuffer(b"".join([members[i] for i in sparse]), "<u2")
        sizes = [len(members[i]) // 2 for i in sparse]
        np.add.at(self.total, places, np.repeat((weight * links)[sparse], sizes))
        np.add.at(self.best, places, np.repeat((weight * best)[sparse], sizes))
        for i in np.flatnonzero(dense):
            places = np.flatnonzero(np.unpackbits(np.frombuffer(members[i], np.uint8)))
            self.total[places] += weight[i] * links[i]
            self.best[places] += weight[i] * best[i]

    def batch(self) -> pa.RecordBatch:
        at = np.flatnonzero(self.total)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(self.block, pa.int64()), len(at)), pa.array(at, pa.int32()), pa.array(self.best[at]), pa.array(self.total[at])],
            ["block", "place", "n_best", "count_sum"])


def score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up postings, which come block by block."""
    current = None
    for batch in batches:
        block, dense, digit, links, best = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "dense", "digit", "links", "best"))
        members = batch.column("members").to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if current is None or current.block != block[a]:
                if current is not None:
                    yield current.batch()
                current = Scores(int(block[a]))
            current.add(members[a:b], dense[a:b], np.int64(1) << digit[a:b].astype(np.int64), links[a:b], best[a:b].astype(np.int64))
    if current is not None:
        yield current.batch()


def with_figures(posted: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every posting with its pair's links in the whole corpus, and whether
    they are the most of all pairs with the same second token.

    Pairs grow with the corpus, so they always meet their postings in a shuffle
    and no task holds all of them."""
    # One row per token of the second vocabulary.
    highest = pairs.groupBy(F.expr("pair & 4294967295").alias("b")).agg(F.max("links").alias("highest"))
    known = pairs.withColumn("b", F.expr("pair & 4294967295")).join(F.broadcast(highest), "b").select(
        "pair", "links", (F.col("links") == F.col("highest")).alias("best"))
    return posted.join(known.hint("merge"), "pair").select("block", "digit", "members", "dense", "links", "best")


def align_vocabularies(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_a`` and ``n_b`` tokens in both vocabularies,
    ``n_groups`` between common ends, ``n_links``, ``n_best`` (links whose pair is
    the most frequent of all with its second token), ``count_sum`` (over links, the
    corpus-wide number of links of the pair) and ``groups_sha256``.

    Null and empty texts have no tokens, nor have texts that either vocabulary
    doesn't give back byte for byte; these have zeros and an empty digest. Rows
    without an id, and rows that repeat one, each get their row.
    """
    scratch = Scratch(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, count = TaskContext.get().partitionId(), 0
        schema = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *(
            (name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("pair", pa.int64()),
            ("digit", pa.int32()), ("documents", pa.int32()), ("members", pa.binary()), ("dense", pa.bool_())])

        def rows(values: dict, size: int) -> pa.RecordBatch:
            values["block"] = pa.repeat(pa.scalar((task << 32) + count, pa.int64()), size)
            return pa.RecordBatch.from_arrays([
                values[f.name].cast(f.type) if f.name in values else pa.nulls(size, f.type) for f in schema], schema=schema)

        for batch in byte_batches(batches, "text", BATCH_BYTES):
            for begin in range(0, batch.num_rows, 1 << 16):
                part = batch.slice(begin, 1 << 16)
                digests, sizes, tokens, links = [], [], [], []
                for groups, both, own in aligner(first, second).align(part.column("text").to_pylist()):
                    digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
                    sizes.append(groups.count(b"|"))
                    tokens.append(both)
                    links.append(own)
                tokens = np.array(tokens, np.int64)
                yield rows({
                    "place": pa.array(np.arange(len(links))), "doc_id": part.column("doc_id"),
                    "n_a": pa.array(tokens & 0xFFFFFFFF), "n_b": pa.array(tokens >> 32),
                    "n_groups": pa.array(sizes), "n_links": pa.array([len(own) // 8 for own in links]),
                    "groups_sha256": pa.array(digests),
                }, len(links))
                found = postings(links)
                if len(found["pair"]):
                    yield rows(found, len(found["pair"]))
                count += 1

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    indexed = scratch.keep(texts.mapInArrow(index, INDEXED))
    posted = indexed.where("pair IS NOT NULL").select("block", "pair", "digit", "documents", "members", "dense")
    pairs = scratch.keep(posted.groupBy("pair").agg(F.sum(F.expr("shiftleft(CAST(documents AS BIGINT), digit)")).alias("links")))
    in_blocks = with_figures(posted, pairs).repartition("block").sortWithinPartitions("block")
    scores = in_blocks.mapInArrow(score_documents, SCORED)
    result = indexed.where("pair IS NULL").join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    kept = Scratch(docs.sparkSession).keep(result)
    scratch.clear()
    return kept
