"""Stages of the corpus pipeline on rows that lack an id or share one; all texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, drop_shared_lines, drop_toxic

SCHEMA = "doc_id long, text string, source string"
PASSAGE = "which of these nine rivers flows past the oldest bridge in town"


def left(stage, spark, rows, data_dir):
    docs = spark.createDataFrame([(*r, "web") for r in rows], SCHEMA).repartition(3)
    got = stage(spark, docs, str(data_dir))
    assert got.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in got.collect())


def test_only_contaminated_rows_go(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, "no river here"), (None, None), (4, "a bridge"), (5, "a town"), (5, "a town")]
    leaked = [(None, f"quiz: {PASSAGE}"), (4, f"{PASSAGE}?"), (6, PASSAGE)]
    assert left(drop_contaminated, spark, clean + leaked, tmp_path) == Counter(clean)


@pytest.mark.parametrize("labels", [[], [(1, None), (None, 1)], [(99, 1), (98, 0)], [(1, 1), (2, 1)]])
def test_all_documents_stay_without_labels_to_learn_from(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, "we met at noon"), (2, "near the market"), (None, "by the river"), (3, None)]
    assert left(drop_toxic, spark, rows, tmp_path) == Counter(rows)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    kept = [(7, "red boats on the lake"), (3, "seven bells rang at dawn"), (None, "Nobody heard the train"), (7, "a text that has no copy")]
    copies = [(None, "red boats on the lake"), (7, "red boats on the lake"), (7, "seven bells rang at dawn"),
              (3, "seven bells rang at dawn "), (None, "nobody heard the train"), (7, "red boats on the lake ")]
    assert left(drop_near_duplicates, spark, kept + copies, tmp_path) == Counter(kept)


def test_shared_lines_go_from_all_rows(spark, tmp_path):
    rows = [(i, f"text {i}\n Menu\nend {i}") for i in range(9)] + [(20, "MENU"), (None, "menu\nnobody"), (None, None)]
    want = [(i, f"text {i}\nend {i}") for i in range(9)] + [(20, ""), (None, "nobody"), (None, "")]
    assert left(drop_shared_lines, spark, rows, tmp_path) == Counter(want)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ["_row", "row", "_group", "_first", "n_lines", "n_dropped", "_line_doc", "_line_flags", "_line_text", "document", "others", "component_id", "label"]
    rows = [(i, f"{'nasty' if i % 2 else 'plain'} words {i} {i * 7} {i * 11} here\nshared", *[f"{n} {i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(tuple(r)[2:] == rows[r.doc_id][2:] for r in found)
    assert STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(rows)
