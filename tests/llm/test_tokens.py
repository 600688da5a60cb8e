import io
import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from reelstar.llm import queries, token_files
from reelstar.llm.batches import Ragged
from reelstar.llm.corpus import (
    COUNTING_TOKENIZER,
    EOS_TOKEN_ID,
    TRAINING_TOKENIZER,
    Corpus,
)
from reelstar.llm.pretokens import PieceEncoder, read_tokenizer
from reelstar.llm.token_counts import count_tokens, build_token_count_table
from reelstar.llm.token_files import read_token_files, stored_order, write_token_files
from reelstar.llm.token_shards import (
    Frame,
    decode_integers,
    encode_integers,
    read_shard,
    write_shard,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_shuffle,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import sort_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0 　aZJé9٣.,!<|>'ßİΣя日😀̸́̌\x00ªʹ",
    *[
        "'s",
        "'ll",
        "Hello",
        "world",
        "<|endoftext|>",
        "<|EndOfText|>",
        "supercalifragilisticexpialidocious",
    ],
]


def encode_with_reference_tokenizer(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def with_prefix_space(definition):
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    return json.dumps(config)


@pytest.mark.parametrize(
    ("file", "change"),
    [
        (TRAINING_TOKENIZER, str),
        (COUNTING_TOKENIZER, str),
        (COUNTING_TOKENIZER, with_prefix_space),
    ],
)
def test_piece_encoder_matches_reference_tokenizer_with_small_cache(file, change):
    rng = random.Random(0)
    definition = change(read_tokenizer(file))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(6000)
    ]
    texts += [
        "".join(map(chr, rng.choices(range(0x20, 0x520), k=4))) for _ in range(3000)
    ]
    encoder = PieceEncoder(definition, cache_bits=12)
    actual = []
    for start in range(0, len(texts), 4):
        actual += (
            encoder.encode_texts(pa.array(texts[start : start + 4]))
            .to_arrow()
            .to_pylist()
        )
    assert actual == encode_with_reference_tokenizer(definition, texts)


@pytest.mark.parametrize("table_bits", [3, 16])
def test_edge_case_token_counts_are_exact_regardless_of_lookup_table_size(
    spark, table_bits
):
    rows = make_edge_case_rows()
    encoded_docs = encode_with_reference_tokenizer(
        read_tokenizer(COUNTING_TOKENIZER), [text for _, text in rows]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, encoded_docs, strict=True)
    ]
    assert collect_sorted_rows(
        count_tokens(documents(spark, rows), COUNTING_TOKENIZER, table_bits)
    ) == sort_rows(expected)


def test_broadcast_table_contains_most_frequent_pre_tokens(spark):
    definition = read_tokenizer(COUNTING_TOKENIZER)
    docs_df = documents(spark, [(1, " the zqxj the zqxj the rare")])
    lookup_table = build_token_count_table(
        docs_df, definition, table_bits=2, sample_documents=10
    )
    pre_tokens, _ = PieceEncoder(definition).split(pa.array([" the zqxj rare"]))
    assert lookup_table.find(pre_tokens.keys).tolist() == [
        1,
        len(encode_with_reference_tokenizer(definition, [" zqxj"])[0]),
        0,
    ]


def test_token_counts_query_matches_reference_tokenizer_without_shuffle(
    spark, small_data
):
    doc_ids, texts = zip(
        *Corpus(spark, small_data).documents.select("doc_id", "text").collect(),
        strict=True,
    )
    counts = map(
        len, encode_with_reference_tokenizer(read_tokenizer(COUNTING_TOKENIZER), texts)
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for doc_id, text, n in zip(doc_ids, texts, counts, strict=True)
    ]
    result_df = queries.token_counts(spark, small_data)
    assert_no_shuffle(result_df)
    assert collect_sorted_rows(result_df) == sorted(expected)


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_integer_encoding_round_trips(values):
    assert (
        decode_integers(
            *encode_integers(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_integer_encoding_separates_control_and_data_bytes():
    control, data = encode_integers(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control, data) == (bytes([0b11_10_01_00]), bytes(range(1, 11)))


def test_frequent_ids_use_one_byte_and_truncated_shard_raises():
    buffer = io.BytesIO()
    tokens = Ragged(np.array([70_000] * 3999 + [5]), np.array([4000]))
    write_shard(buffer, [Frame(np.array([7]), np.array([False]), tokens)])
    assert len(buffer.getvalue()) < 4000 * 1.25 + 100
    (frame,) = read_shard(io.BytesIO(buffer.getvalue()))
    assert frame.doc_ids.tolist() == [7] and np.array_equal(
        frame.tokens.values, tokens.values
    )
    with pytest.raises(ValueError, match="too early"):
        list(read_shard(io.BytesIO(buffer.getvalue()[:-1])))


def test_edge_case_rows_round_trip_across_shards_in_doc_id_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 50_000)
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "my tokens")
    manifest_df = write_token_files(
        documents(spark, rows),
        output_dir,
        TRAINING_TOKENIZER,
        EOS_TOKEN_ID,
        shard_tokens=1,
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()

    encoded_docs = encode_with_reference_tokenizer(
        read_tokenizer(TRAINING_TOKENIZER), [text for _, text in rows]
    )
    expected = sort_rows(
        (doc_id, [*token_ids, EOS_TOKEN_ID])
        for (doc_id, _), token_ids in zip(rows, encoded_docs, strict=True)
    )
    assert (
        sort_rows(
            (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
        )
        == expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert manifest_df.count() > 2
    assert all(
        (tmp_path / "my tokens/shards" / row.shard).stat().st_size == row.n_bytes
        for row in manifest_df.collect()
    )


def test_task_rolls_over_to_new_shard_at_token_limit(spark, tmp_path):
    docs_df = documents(spark, [(1, "word " * 250_000)] * 3)
    output_dir = str(tmp_path / "tokens")
    manifest_df = write_token_files(
        docs_df, output_dir, TRAINING_TOKENIZER, 70_000, shard_tokens=1000
    )
    assert collect_sorted_rows(manifest_df.select("start", "n_tokens")) == [
        (n * 250_001, 250_001) for n in range(3)
    ]
    assert (
        np.frombuffer(read_token_files(spark, output_dir).first().ids, "<u4")[-1]
        == 70_000
    )


def test_orphan_shard_from_failed_task_is_ignored_and_missing_shard_raises(
    spark, tmp_path
):
    output_dir = tmp_path / "tokens"
    manifest_df = write_token_files(
        documents(spark, [(1, "word")]),
        str(output_dir),
        TRAINING_TOKENIZER,
        EOS_TOKEN_ID,
    )
    shard_path = output_dir / "shards" / manifest_df.first().shard
    shard_path.with_name("000000000-00001.tokens").write_bytes(
        shard_path.read_bytes()[:-1]
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir)).select("doc_id", "n_tokens")
    ) == [(1, 2)]
    shard_path.unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_token_files(spark, str(output_dir)).collect()


def test_stored_order_preserves_source_row_order(spread_spark, tmp_path):
    docs_df = documents(spread_spark, [(n, prose(n, 10)) for n in range(40)]).select(
        "doc_id", "text"
    )
    docs_df.orderBy(desc("doc_id")).write.parquet(str(tmp_path / "docs"))
    stored_df = spread_spark.read.parquet(str(tmp_path / "docs"))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        stored_df, output_dir, TRAINING_TOKENIZER, EOS_TOKEN_ID, stored_order()
    )
    actual = read_token_files(spread_spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [*range(39, -1, -1)]


def test_empty_input_yields_no_rows_and_existing_output_dir_raises(spark, tmp_path):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "tokens")
    assert count_tokens(empty_df, COUNTING_TOKENIZER).count() == 0
    assert (
        write_token_files(
            empty_df, output_dir, TRAINING_TOKENIZER, EOS_TOKEN_ID
        ).count()
        == 0
    )
    assert read_token_files(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, output_dir, TRAINING_TOKENIZER, EOS_TOKEN_ID)


def test_token_files_query_matches_reference_tokenizer(spark, small_data):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            Corpus(spark, small_data).documents.select("doc_id", "text")
        ),
        strict=True,
    )
    encoded_docs = [
        np.array([*token_ids, EOS_TOKEN_ID], "<u4")
        for token_ids in encode_with_reference_tokenizer(
            read_tokenizer(TRAINING_TOKENIZER), texts
        )
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, encoded_docs[:-1]), initial=0),
        map(len, encoded_docs),
        map(zlib.crc32, encoded_docs),
        strict=True,
    )
    assert collect_sorted_rows(
        queries.token_files(spark, small_data).drop("shard")
    ) == list(expected)
