import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    junk,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from vereda.llm.jobs import read_table, read_training_labels
from vereda.llm.quality_classifier import fit_attention_model, score_quality

RNG = random.Random(1)
ORIGINAL = prose(RNG, 300)
PASSAGE = prose(RNG, 60)
OPENING = prose(RNG, 200)
PLANTED_DOCS = {
    1000: ORIGINAL,
    1001: ORIGINAL,
    1002: apply_random_edits(RNG, ORIGINAL, 2),
    1003: junk(RNG, 200),
    1004: f"{prose(RNG, 200)}\n{PASSAGE}",
    1005: f"{OPENING} {PASSAGE}",
    1006: prose(RNG, 100_000),
}


def table(spark, ids, texts):
    """Build documents from a null source and a higher-weighted one, with extra columns the stages must preserve."""
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.when(F.col("doc_id") % 4 > 0, "web"),
    }
    extra_cols = {
        name: F.lit(name)
        for name in ("copy", "document", "kept_bytes", "removed_spans", "token_ids")
    }
    docs = documents(spark, texts, ids).withColumns(
        {**metadata_cols, "n_chars": F.length("text").cast("bigint"), **extra_cols}
    )
    return with_conflicting_columns(docs)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder, (texts, labels) = tmp_path_factory.mktemp("corpus"), make_labelled_corpus(
        seed=2, count=200
    )
    table(
        spark, [*range(200), *PLANTED_DOCS], [*texts, *PLANTED_DOCS.values()]
    ).write.parquet(f"{folder}/documents.parquet")
    documents(spark, texts, quality=labels).drop("text").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the stages in sequence and return the input documents followed by each stage's output."""
    dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, run_stage in corpus_pipeline.PIPELINE_STAGES:
        run_stage(spark, dfs[-1], folder).write.parquet(f"{folder}/{name}")
        dfs.append(spark.read.parquet(f"{folder}/{name}"))
    return dfs


def test_all_stages_except_last_preserve_columns(results):
    for result_df in results[1:-1]:
        assert result_df.dtypes == results[0].dtypes
        row = result_df.first()
        assert all(row[name] == f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
        assert (row["copy"], row.document, row.kept_bytes) == (
            "copy",
            "document",
            "kept_bytes",
        )


def test_each_stage_removes_planted_cases_and_preserves_clean_documents(results):
    original, filtered, deduplicated, trimmed = (
        collect_by_doc_id(result_df, "text", "n_chars") for result_df in results[:4]
    )
    clean_ids = {
        doc_id
        for doc_id, label in enumerate(make_labelled_corpus(seed=2, count=200)[1])
        if label
    }
    assert filtered.keys() == clean_ids | PLANTED_DOCS.keys() - {1003}
    assert deduplicated == {
        doc_id: original[doc_id] for doc_id in filtered.keys() - {1001, 1002}
    }
    assert trimmed == deduplicated | {1005: (f"{OPENING} ", len(OPENING) + 1)}


def test_mixed_corpus_is_tokenized_row_by_row(spark, folder, results):
    copy_counts = Counter(collect_tuples(results[4], "doc_id", "source"))
    # The null source is too small to fill its 25% share, so it is capped at twice its size and "web" gets the rest.
    assert {count for (_, source), count in copy_counts.items() if source is None} == {
        2
    }
    assert {count for (_, source), count in copy_counts.items() if source == "web"} == {
        1,
        2,
    }
    assert sorted(doc_id for doc_id, _ in copy_counts) == sorted(
        collect_by_doc_id(results[3], "text")
    )
    assert (
        Counter(
            collect_tuples(
                results[5].filter("lossless AND n_tokens > 0"), "doc_id", "source"
            )
        )
        == copy_counts
    )
    assert collect_tuples(corpus_pipeline.run(spark, folder)) == collect_tuples(
        results[5]
    )


def test_every_stage_handles_edge_case_rows(spark, folder):
    rows = [
        (None, "no id"),
        (5001, None),
        (5002, ""),
        (5003, "said twice"),
        (5003, "said twice"),
        (5005, " "),
    ]
    docs = table(spark, *map(list, zip(*rows)))
    stages = dict(corpus_pipeline.PIPELINE_STAGES)
    outputs = {
        name: run_stage(spark, docs, folder) for name, run_stage in stages.items()
    }
    model = fit_attention_model(
        read_table(spark, folder, "documents"), read_training_labels(spark, folder)
    )
    predictions = collect_by_doc_id(score_quality(docs, model), "predicted")
    assert collect_tuples(outputs["quality_classifier"]) == [
        row for row in collect_tuples(docs) if predictions[row[0]]
    ]
    assert collect_tuples(outputs["suffix_array_dedup"]) == collect_tuples(docs)
    assert collect_tuples(outputs["ngram_jaccard_join"]) == collect_tuples(
        docs.distinct()
    )
    assert sum(
        len(brute_force.words(row.text)) for row in outputs["source_mixing"].collect()
    ) in range(6, 13)
    assert collect_tuples(outputs["bpe_encoding"], "n_tokens", "lossless") == [
        (count, True) for count in (0, 0, 1, 2, 2, 2)
    ]


def test_every_stage_handles_empty_input(spark, folder):
    for _, run_stage in corpus_pipeline.PIPELINE_STAGES:
        assert run_stage(spark, table(spark, [], []), folder).collect() == []
