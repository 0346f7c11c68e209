"""Detect and redact PII using regex rules plus a character-level tagger that catches what the rules miss.

``fit_tagger`` trains on a bounded number of windows, using your own labelled spans or those generated by
``personal_examples``. Detection is a single shuffle-free pass in which the model reads every character.

Null and empty texts have no spans. Texts are tagged in windows and never truncated, so a task needs about ten
times the size of its longest text in memory. Invalid UTF-8 is decoded with replacement characters. Rows are
processed independently, so duplicates and null ids need no special handling. Empty input gives empty output.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.llm import arrays, crf
from vereda.llm.char_tagger import PADDING, Tagger, TrainingConfig, train
from vereda.llm.personal_examples import EXCERPT_CHARS
from vereda.llm.personal_patterns import KINDS, Span, find_pattern_spans
from vereda.llm.text_blocks import (
    TextBlock,
    make_text_udf,
    set_default_arrow_batch_size,
    text_bytes,
)
from vereda.llm.window_tagging import WindowConfig, extract_symbols, tag_spans

# Maximum number of labelled windows used to train a tagger.
TRAINING_WINDOWS = 16_000

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def _valid_text() -> Column:
    return F.make_valid_utf8(text_bytes().cast("string")).cast("binary")


def _training_windows(text: bytes, spans: list[dict], width: int) -> Iterator[dict]:
    """Split a labelled text into padded windows, ending a window early to avoid splitting a span that fits the next."""
    symbols, _ = extract_symbols(np.frombuffer(text, np.uint8), np.zeros(1, np.int64))
    tags = np.full(len(symbols) + 1, crf.OUTSIDE_TAG, np.uint8)
    for span in spans:
        span_tags = tags[:-1][span["start"] : span["end"]]
        if not span_tags.any():
            span_tags[:] = crf.begin_tag(KINDS.index(span["kind"])) + (
                np.arange(len(span_tags)) > 0
            )
    start = 0
    while start < len(symbols):
        next_tags = tags[start + 1 : start + width + 1]
        boundaries = np.flatnonzero(
            (next_tags == crf.OUTSIDE_TAG) | (next_tags % 2 == 1)
        )
        end = start + (boundaries[-1] + 1 if len(boundaries) else width)
        window_tags = tags[start:end].copy()
        if window_tags[0] != crf.OUTSIDE_TAG:
            window_tags[0] = crf.begin_tag((window_tags[0] - 1) // 2)
        padded = symbols[start:end].tobytes().ljust(width, bytes([PADDING]))
        yield {
            "symbols": padded,
            "tags": window_tags.tobytes().ljust(width, bytes([crf.OUTSIDE_TAG])),
        }
        start = end


def fit_tagger(
    labelled_df: DataFrame,
    windows: int = TRAINING_WINDOWS,
    width: int = EXCERPT_CHARS,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, each span with a ``kind`` and ``start``/``end`` character offsets.

    Texts are split into windows of ``width`` characters, and at most ``windows`` of them are sampled by hash. Spans
    that are null, have an unknown kind or overlap an earlier span are ignored. A tagger trained on no text detects nothing.
    """

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"symbols": pa.binary(), "tags": pa.binary()})
        for batch in batches:
            windows_per_text = (
                _training_windows(row["text"], row["spans"] or [], width)
                for row in batch.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [
                    window
                    for text_windows in windows_per_text
                    for window in text_windows
                ],
                schema,
            )

    valid_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*KINDS) & span["start"].between(0, span["end"]),
    )
    cleaned_df = labelled_df.select(
        _valid_text().alias("text"), valid_spans.alias("spans")
    )
    windows_df = cleaned_df.mapInArrow(
        split_into_windows, "symbols binary, tags binary"
    ).orderBy(F.xxhash64("symbols"), "symbols", "tags")
    symbols, tags = (
        arrays.get_bytes_and_offsets(column)[0].reshape(-1, width).T
        for column in windows_df.limit(windows).toArrow()
    )
    return train(symbols, tags, len(KINDS), training)


def _is_new_span(pattern_spans: list[Span], span: Span) -> bool:
    """Return whether ``span`` neither overlaps a pattern span of its own kind nor lies within one of another kind.

    ``pattern_spans`` must be sorted.
    """
    for kind in range(len(KINDS)):
        index = bisect_left(pattern_spans, (kind, span.end))
        if index and (previous := pattern_spans[index - 1]).kind == kind:
            if (
                previous.end > span.start
                if kind == span.kind
                else previous.start <= span.start and span.end <= previous.end
            ):
                return False
    return True


def _detect_spans(
    tagger: Tagger, windows: WindowConfig, block: TextBlock
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its pattern spans and the additional spans found by the tagger."""
    predictions = tag_spans(
        tagger, *extract_symbols(block.data, block.offsets), windows
    )
    candidates = list(
        map(
            Span,
            predictions.kind.tolist(),
            predictions.start.tolist(),
            predictions.end.tolist(),
        )
    )
    row_offsets = np.searchsorted(predictions.row, np.arange(len(block) + 1))
    for row, raw_text in enumerate(block.rows["text"].to_pylist()):
        pattern_spans = find_pattern_spans(text := raw_text.decode())
        yield text, pattern_spans, [
            span
            for span in candidates[row_offsets[row] : row_offsets[row + 1]]
            if _is_new_span(pattern_spans, span)
        ]


def _build_span_lists(
    tagger: Tagger, windows: WindowConfig, block: TextBlock
) -> pa.Array:
    def combine_spans(
        pattern_spans: list[Span], tagger_spans: list[Span]
    ) -> list[tuple]:
        spans = sorted(
            [
                *((*span, True) for span in pattern_spans),
                *((*span, False) for span in tagger_spans),
            ]
        )
        return [(KINDS[kind], *rest) for kind, *rest in spans]

    return pa.array(
        [
            combine_spans(pattern_spans, tagger_spans)
            for _, pattern_spans, tagger_spans in _detect_spans(tagger, windows, block)
        ],
        _ARROW_SPANS_TYPE,
    )


def _mask_texts(tagger: Tagger, windows: WindowConfig, block: TextBlock) -> pa.Array:
    def mask_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
            if start >= cursor:
                parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return pa.array(
        [
            mask_spans(text, pattern_spans + tagger_spans)
            for text, pattern_spans, tagger_spans in _detect_spans(
                tagger, windows, block
            )
        ],
        pa.string(),
    )


def detect_pii(
    docs: DataFrame, tagger: Tagger, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind (in ``KINDS`` order) and then by start offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` character offsets, and a ``by_pattern`` flag. All
    pattern spans are included. Tagger spans are dropped if they overlap a pattern span of the same kind or lie
    within one of another kind. Other input columns are ignored.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id",
        make_text_udf(partial(_build_span_lists, tagger, windows), SPANS_SCHEMA)(
            _valid_text()
        ).alias("spans"),
    )


def redact(
    docs: DataFrame, tagger: Tagger, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, leaving other columns unchanged.

    Overlapping spans are merged and take the kind of the first. Null texts stay null.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    redacted_text = make_text_udf(partial(_mask_texts, tagger, windows), "string")(
        _valid_text()
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted_text))
