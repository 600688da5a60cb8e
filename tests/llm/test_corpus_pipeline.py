from collections import Counter

import pytest

import corpus_pipeline
from reelstar.operators.tables import create_literal_df
from reelstar.scratch import OUTPUT_SETTING, materialize
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import collect_sorted_rows, create_session_with_settings

BENCHMARK_ITEM = prose(9000, 30)


def write_corpus_folder(spark, folder, rows):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_every_stage_is_applied_and_shards_preserve_mix_order(spark, tmp_path):
    clean = [
        (n, prose(n, 200), "en", "hot" if n < 80 else f"small {n % 4}")
        for n in range(100)
    ]
    low_quality = [
        (100, None),
        (101, "buy now " * 50),
        (102, prose(102).replace(" ", " | ")),
    ]
    duplicates = [(103, prose(1, 200)), (104, prose(2, 200) + " more"), clean[3]]
    folder = write_corpus_folder(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, (105, f"{prose(105)} {BENCHMARK_ITEM}")],
    )

    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    ids = [
        [doc_id for (doc_id,) in collect_sorted_rows(result.select("doc_id"))]
        for result in results
    ]
    assert ids[1:4] == [
        sorted([*range(100), 3, 103, 104, 105]),
        [*range(100), 105],
        [*range(100)],
    ]
    assert ids[5] == ids[4] and set(ids[4]) >= set(range(80, 100))

    is_hot_source = [row.doc_id < 80 for row in results[5].orderBy("start").collect()]
    assert sum(is_hot_source) < 80
    assert Counter(is_hot_source[:48]) == {True: 32, False: 16}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    expected_dropped = {"quality_rules": 13, "jaccard_join": 1}.get(name, 0)
    result = stage(
        spark,
        documents(spark, make_edge_case_rows()),
        write_corpus_folder(spark, tmp_path, []),
    )
    assert len(result.collect()) == len(make_edge_case_rows()) - expected_dropped


def test_empty_corpus_writes_empty_manifest(spark, tmp_path):
    session = create_session_with_settings(
        spark, {OUTPUT_SETTING: str(tmp_path / "out")}
    )
    assert (
        corpus_pipeline.run(session, write_corpus_folder(spark, tmp_path, [])).count()
        == 0
    )
    assert (tmp_path / "out/tokens/manifest/_SUCCESS").exists()
