"""Stages of the corpus pipeline on rows with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline


def stored(spark, tmp_path, rows):
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_one_row_of_repeated_rows_stays(spark, tmp_path):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 1), (None, "a", 1), (None, "c", 1), (None, "c", 1), (2, None, 0), (3, "", 0)]
    kept = corpus_pipeline.keep_one_copy(spark, stored(spark, tmp_path, rows), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a", 1), (1, "b", 1), (None, "c", 1), (3, "", 0)], key=str)


def test_near_copies_go_by_row_not_by_id(spark, tmp_path):
    rng = random.Random(2)
    text = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(100))
    shared, other, third = text(), text(), text()
    rows = [(1, shared, 1), (5, f"{shared} more", 1), (5, other, 1), (None, f"{shared} again", 1), (None, third, 1), (9, None, 0)]
    kept = corpus_pipeline.keep_one_version(spark, stored(spark, tmp_path, rows), "")
    assert {tuple(r) for r in kept.collect()} == {(1, shared, 1), (5, other, 1), (None, third, 1), (9, None, 0)}


def test_a_rejected_row_leaves_others_of_its_id(spark, tmp_path):
    rng = random.Random(4)
    plain = lambda: ". ".join(" ".join(rng.choice(("stone", "river", "field")) for _ in range(8)).capitalize() for _ in range(5)) + "."
    loud = lambda: " ".join(rng.choice(("BUY!!!", "NOW $$$", "CLICK >>>", "100% FREE!!")) for _ in range(30))
    rows = [(i, (plain, loud)[i % 2](), 1) for i in range(80)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    extra = [(500, plain(), 1), (500, loud(), 1), (None, plain(), 1), (None, loud(), 1)]
    kept = corpus_pipeline.keep_good(spark, stored(spark, tmp_path, rows + extra), str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {*rows[::2], extra[0], extra[2]}
