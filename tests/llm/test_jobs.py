"""Test the jobs on the sample tables against the brute-force reference implementations."""

import os
from collections import Counter
from hashlib import sha256
from itertools import cycle
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id
from tests.support import read_table, collect_tuples
from vereda.llm import bpe, jobs


def read_document_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_table(data_dir, "documents")}


def held_out_labels(data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(data_dir, "labels")}
    return {
        doc_id: label
        for doc_id, label in labels.items()
        if crc32(b"%d" % doc_id) % 4 == 2
    }


def digest(data):
    return sha256(data).hexdigest()


def test_evaluate_quality_rules(spark, sample):
    results = {
        row.doc_id: row for row in jobs.evaluate_quality_rules(spark, sample).collect()
    }
    expected_counts = {
        doc_id: brute_force.text_counts(text)
        for doc_id, text in read_document_texts(sample).items()
    }
    assert {doc_id: row[1:6] for doc_id, row in results.items()} == expected_counts
    labels = held_out_labels(sample).items()
    is_correct = [
        results[doc_id].kept == label
        for doc_id, label in labels
        if not results[doc_id].base_failed
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_quality_scores_are_accurate_without_label_leakage(spark, sample, tmp_path):
    scores = collect_by_doc_id(
        jobs.compute_quality_scores(spark, sample), "held_out", "predicted", "score"
    )
    labels = held_out_labels(sample)
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, (held_out, _, _) in scores.items()
    )
    assert sum(
        scores[doc_id][1] == label for doc_id, label in labels.items()
    ) >= 0.9 * len(labels)

    os.symlink(f"{sample}/documents.parquet", tmp_path / "documents.parquet")
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    labels_df.filter(~labels_df.doc_id.isin(*labels)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        collect_by_doc_id(
            jobs.compute_quality_scores(spark, str(tmp_path)),
            "held_out",
            "predicted",
            "score",
        )
        == scores
    )


def test_compute_source_mix(spark, sample):
    rows = jobs.compute_source_mix(spark, sample).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in read_table(sample, "documents"):
        sizes[row["source"]] += len(brute_force.words(row["text"]))
    targets = brute_force.compute_target_sizes(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2])))
    )
    assert len(rows) == len(read_document_texts(sample))
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        max_stddev = sum(row.size**2 / 4 for row in rows if row.source == source) ** 0.5
        assert abs(sampled_sizes[source] - target) <= 3 * max_stddev


def test_summarize_repeated_text(spark, sample):
    texts = read_document_texts(sample)
    assert collect_tuples(jobs.summarize_repeated_text(spark, sample)) == [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
            digest(remaining),
        )
        for doc_id, (spans, remaining) in brute_force.repeats(texts, 50).items()
    ]


def test_cluster_near_duplicates(spark, sample):
    shingle_sets = {
        doc_id: brute_force.shingles(text, 4)
        for doc_id, text in read_document_texts(sample).items()
    }
    component_ids = brute_force.components(
        shingle_sets, brute_force.links(shingle_sets, 0.85)
    )
    expected = sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )
    assert collect_tuples(jobs.cluster_near_duplicates(spark, sample)) == expected


def test_shard_documents(spark, sample):
    sharded_df = jobs.shard_documents(spark, sample, limit=100_000)
    assert collect_by_doc_id(sharded_df, "n_bytes") == {
        doc_id: 8 + len(text.encode())
        for doc_id, text in read_document_texts(sample).items()
    }
    shards = collect_tuples(sharded_df.groupBy("hash_prefix").sum("n_bytes"))
    assert max(size for _, size in shards) <= 100_000
    assert not any(
        next_prefix.startswith(prefix)
        for (prefix, _), (next_prefix, _) in zip(shards, shards[1:])
    )


def test_find_nearest_neighbours(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(sample, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query_id, *pair)
        for query_id in query_ids
        for pair in brute_force.nearest(vectors, query_id, 20)
    }
    actual = collect_tuples(
        jobs.find_nearest_neighbours(spark, sample), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)


def test_compute_token_digests(spark, sample):
    tokenizer = Tokenizer.from_file(
        f"{os.environ[bpe.TOKENIZER_DIR_ENV_VAR]}/{bpe.DEFAULT_FILE}"
    )
    texts = read_document_texts(sample)
    tokens_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in sorted(texts.items())
    }
    assert collect_tuples(jobs.compute_token_digests(spark, sample)) == [
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids)).encode()),
            digest(texts[doc_id].encode()),
        )
        for doc_id, token_ids in tokens_by_doc.items()
    ]


def test_sample_by_importance(spark, sample):
    target_texts = [row["text"] for row in read_table(sample, "benchmark")]
    expected = brute_force.importance_ranks(
        sorted(read_document_texts(sample).items()), target_texts
    )
    assert (
        collect_tuples(jobs.sample_by_importance(spark, sample).drop("n_words"))
        == expected
    )


def test_summarize_pii_spans(spark, sample):
    texts = read_document_texts(sample)
    rows = jobs.summarize_pii_spans(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.n_added for row in rows)
    for row in rows:
        matches = brute_force.find_pii_matches(texts[row.doc_id])
        kind_counts = Counter(kind for kind, _, _ in matches)
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert row.base_sha256 == digest(",".join(expected_spans).encode())
        assert set(expected_spans) <= set(row.spans.split(","))
    rows_without_digits = [
        row for row in rows if not any(map(str.isdigit, texts[row.doc_id]))
    ]
    assert sum(row.spans != "" for row in rows_without_digits) <= 0.005 * len(
        rows_without_digits
    )


def test_quantize_embeddings(spark, sample):
    rows = read_table(sample, "embeddings")
    codebooks, encoded_rows = brute_force.product_quantize(
        [(row["vec_id"], row["embedding"]) for row in rows]
    )
    labels = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in encoded_rows:
        error_by_label[labels[vec_id]] += error
    codebook_digest = digest(
        ",".join(
            str(value)
            for codebook in codebooks
            for centroid in codebook
            for value in centroid
        ).encode()
    )
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], codebook_digest)
        for vec_id, code, error in encoded_rows
    ]
    assert collect_tuples(jobs.quantize_embeddings(spark, sample)) == expected
