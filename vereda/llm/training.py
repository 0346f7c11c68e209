"""Shared utilities for the quality models: size-limited training samples and the logistic function."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.llm.text_blocks import texts


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of labelled rows and total text bytes in a training sample."""

    rows: int = 4000
    text_bytes: int = 12 << 20


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Return whole texts with their ``label``, sampled and ordered deterministically by a hash of ``doc_id``.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1; any other value, including null, is
    ignored. Rows are deduplicated, and conflicting labels resolve to the minimum. A text that exceeds
    the byte limit on its own is skipped, and ``ValueError`` is raised if every sampled text does.
    """
    corpus = texts(docs)
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    labels = labels.select(
        "doc_id", F.col("quality").try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(corpus, "doc_id", "left_semi")
    )
    candidates_df = corpus.join(
        F.broadcast(labels.orderBy(*sample_order).limit(limits.rows)), "doc_id"
    )
    sample_df = candidates_df.filter(F.octet_length("text") <= limits.text_bytes)
    sample_df = sample_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy(*sample_order))
    sample_table = (
        sample_df.withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= limits.text_bytes)
        .toArrow()
    )
    if not len(sample_table) and not candidates_df.isEmpty():
        raise ValueError(
            f"every labelled text is longer than the sample's bound of {limits.text_bytes} bytes"
        )
    return sample_table


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
