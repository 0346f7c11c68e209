"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result is
materialized to the cluster's shared storage and read back, so losing an executor recomputes at most part of
one stage. All stages except the last preserve their input columns. Every stage accepts an empty DataFrame,
and columns that a stage does not reference are passed through regardless of their names.
Texts are never truncated, so a task needs memory of about 40 times the size of its longest text.

    spark-submit --py-files vereda.zip corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm import bpe, mixing
from vereda.llm.jaccard_join import deduplicate_similar
from vereda.llm.jobs import SOURCE_WEIGHTS, read_table, read_training_labels
from vereda.llm.quality_classifier import fit_attention_model, filter_by_quality
from vereda.llm.suffix_dedup import remove_repeats
from vereda.session import build_session
from vereda.storage.editions import publish
from vereda.storage.scratch import stage, workspace

log = logging.getLogger(__name__)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the attention classifier on the labelled documents in ``sf_dir`` and keep the rows it predicts as good.

    Null and empty texts are scored like any other, and duplicate rows are kept or dropped together.
    If there are no labels to train on, log a warning and return all rows.
    """
    model = fit_attention_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    if not model.is_trained:
        log.warning(
            "%s has no labelled documents to learn from, so none is rejected for its quality",
            sf_dir,
        )
        return docs
    return filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words and rows with a null id are not clustered and are kept. Exact duplicate rows are
    reduced to one, and different texts that share an id are evaluated independently.
    """
    return deduplicate_similar(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte span that also occurs in a document with a smaller id, and recompute ``n_chars``.

    Documents left with no words are dropped. Documents with no removed spans, including null and empty ones,
    are unchanged. Rows that share an id are processed independently and not deduplicated against each other.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    is_unchanged = F.size("removed_spans") == 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length("text")
        )
        document = document.withField("n_chars", n_chars)
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample the sources, weighted 3, 1, 2, ... in name order, to a budget of 150% of the word count.

    Each row is emitted at most twice, and copies keep their ``doc_id``. A null source sorts last,
    and sources with no words are excluded. Input rows that share an id are sampled the same number of times.
    """
    sources_df = mixing.assign_cyclic_weights(
        mixing.compute_source_sizes(docs, mixing.word_count()), SOURCE_WEIGHTS
    )
    packed_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mixing.repeat_documents(
        packed_df, mixing.compute_repetition_rates(sources_df)
    ).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids and whether they decode back to the original text.

    A null text produces no tokens. Duplicate rows are each encoded.
    """
    tokens_df = bpe.round_trip(
        docs, bpe.Vocabulary.load(), keep=["doc_id", "lang", "source"]
    ).drop("decoded")
    return tokens_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = PIPELINE_STAGES
    with workspace(spark) as scratch:
        for _, transform in intermediate_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="where the next edition of tokens.parquet is published"
    )
    arguments = parser.parse_args()
    session = build_session()
    print(
        publish(
            session,
            arguments.out_dir,
            tables={"tokens": run(session, arguments.data_dir)},
        ).folder
    )
