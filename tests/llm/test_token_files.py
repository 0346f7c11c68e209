import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_doc_id, with_conflicting_columns
from tests.support import collect_tuples
from vereda.llm.token_files import count_tokens, write_token_files

END = 0x0102


def with_file_basename(df):
    return df.withColumn("file", F.substring_index("file", "/", -1))


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1 << 22), ("<u2", 7), (">u4", 1)]
)
def test_counts_documents_spanning_blocks_and_stripes(
    spark, tmp_path, token_type, block_tokens
):
    rng, expected = random.Random(1), []
    for file_name in ("first.bin", "odd name 100%.bin"):
        tokens = []
        for doc_index, length in enumerate(
            [0, 1500, *rng.choices([0, 0, 1, 6, 7, 8, 30], k=60)]
        ):
            expected.append((file_name, doc_index, len(tokens), length, True))
            # When adjacent, these IDs form the separator's byte sequence across a token boundary.
            tokens += [*rng.choices([0x0200, 0x0001], k=length), END]
        np.array(tokens, token_type).tofile(tmp_path / file_name)
    assert (
        collect_tuples(
            with_file_basename(
                count_tokens(spark, str(tmp_path), END, token_type, block_tokens)
            )
        )
        == expected
    )


def test_handles_unterminated_truncated_and_empty_files(spark, tmp_path):
    (tmp_path / "below").mkdir()
    (tmp_path / "below" / "open").write_bytes(np.array([5, END, 5, 5], "<u2").tobytes())
    (tmp_path / "cut").write_bytes(np.array([5, 5, 5], "<u2").tobytes() + b"\x02")
    (tmp_path / "empty").write_bytes(b"")
    counts_df = with_file_basename(
        count_tokens(spark, str(tmp_path), END, block_tokens=2)
    )
    assert collect_tuples(counts_df) == [
        ("cut", 0, 0, 3, False),
        ("open", 0, 0, 1, True),
        ("open", 1, 2, 2, False),
    ]


def test_write_and_count_round_trip(spark, tmp_path):
    rows = [
        (1, [4, 5]),
        (1, [4, 5]),
        (2, []),
        (3, None),
        (None, [6]),
        (4, [7] * 300_000),
    ]
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(2)
    )
    written_df = write_token_files(encoded_df, str(tmp_path / "tokens"), END)
    joined_df = with_file_basename(
        count_tokens(spark, str(tmp_path / "tokens"), END)
    ).join(written_df, ["file", "start"], "full")
    assert joined_df.count() == len(rows)
    assert collect_by_doc_id(joined_df, "n_tokens") == {
        1: 2,
        2: 0,
        3: 0,
        None: 1,
        4: 300_000,
    }


def test_rejects_out_of_range_token_id(spark, tmp_path):
    encoded_df = spark.createDataFrame(
        [(1, [70_000])], "doc_id long, token_ids array<int>"
    )
    with pytest.raises(PythonException, match="70000"):
        write_token_files(encoded_df, str(tmp_path / "tokens"), END)


def test_handles_empty_input(spark, tmp_path):
    encoded_df = spark.createDataFrame([], "doc_id long, token_ids array<int>")
    assert write_token_files(encoded_df, str(tmp_path / "tokens"), END).collect() == []
    assert count_tokens(spark, str(tmp_path / "tokens"), END).collect() == []
