"""Jobs that run the operators on a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm import bpe, mixing, neighbours, sharding, vector_codes
from vereda.llm.importance import SamplingConfig, fit_importance, rank_by_importance
from vereda.llm.jaccard_join import find_similarity_components
from vereda.llm.personal_data import detect_pii, fit_tagger
from vereda.llm.personal_examples import build_labelled_examples
from vereda.llm.personal_patterns import KINDS
from vereda.llm.quality_classifier import fit_attention_model, score_quality
from vereda.llm.quality_rules import apply_quality_rules, fit_ngram_model
from vereda.llm.suffix_dedup import MIN_LENGTH, remove_repeats
from vereda.operators.joins import lookup_join
from vereda.storage.editions import new_edition
from vereda.storage.scratch import stage

SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, which is excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rule and n-gram filters."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs, fit_ngram_model(docs, read_training_labels(spark, data_dir))
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the passage-attention classifier and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(
        docs, fit_attention_model(docs, read_training_labels(spark, data_dir))
    )
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])


def compute_source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the mix (``taken``)."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    doc_sizes = stage(doc_sizes.withColumn("row", F.monotonically_increasing_id()))
    rates = mixing.compute_repetition_rates(
        mixing.assign_cyclic_weights(
            mixing.compute_source_sizes(doc_sizes, F.col("size")), weights
        )
    )
    mixed = mixing.repeat_documents(doc_sizes, rates)
    sampled_totals = mixed.groupBy("row").agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    report = (
        lookup_join(doc_sizes, sampled_totals, "row")
        .fillna(0, ["taken", "copies"])
        .withColumnRenamed("source", "own_source")
    )
    report = report.join(rates, F.col("own_source").eqNullSafe(F.col("source")))
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def summarize_repeated_text(
    spark: SparkSession, data_dir: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Count each document's bytes and spans removed as duplicates of earlier text, and hash the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_length
    )
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (F.octet_length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def cluster_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_size: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of similar documents."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), shingle_size, threshold
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Publish the documents in shards of at most ``limit`` bytes, and return the shard each one was written to."""
    assigned = sharding.assign_shards(read_table(spark, data_dir, "documents"), limit)
    with new_edition(spark, out_dir) as edition:
        written = sharding.write_shards(assigned, f"{edition.folder}/documents.parquet")
    metadata_columns = {
        "hash_prefix": F.substr(F.bin("shard"), F.lit(2)),
        "byte_limit": F.lit(limit).cast("bigint"),
    }
    return written.select("doc_id", "n_bytes", "shard", "depth").withColumns(
        metadata_columns
    )


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_stride == 0)
    return neighbours.search(
        neighbours.build_index(vectors), queries, k, skip_self=True
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load(tokenizer_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sample_by_importance(
    spark: SparkSession,
    data_dir: str,
    target: str = "benchmark",
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return each document's importance weight and score against the ``target`` table, and its rank if sampled."""
    docs = read_table(spark, data_dir, "documents")
    return rank_by_importance(
        docs, fit_importance(docs, read_table(spark, data_dir, target)), sampling
    )


def summarize_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: pattern match counts by kind, their digest, all spans and the number the tagger added."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matched", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    detections = detect_pii(docs, fit_tagger(build_labelled_examples(docs)))
    return detections.withColumn(
        "matched", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, KINDS),
        F.sha2(format_spans(F.col("matched")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("matched")).cast("bigint").alias("n_added"),
    )


def quantize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and quantization error, the total error for its label, and the codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    quantized = vector_codes.compress(
        vectors.select("vec_id", "embedding", "label"), codebooks
    )
    # Wrap the label in a struct to make the join key null-safe.
    quantized = stage(
        quantized.select("vec_id", "code", "error", F.struct("label").alias("group"))
    )
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    return lookup_join(
        quantized, quantized.groupBy("group").agg(label_error), "group"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
