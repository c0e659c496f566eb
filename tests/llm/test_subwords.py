import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import fail_first_task_attempt, create_df, collect_by_key
from tillhouse.llm.queries import subword_round_trip, get_tokenizer_path
from tillhouse.llm.subwords import decode, encode


@pytest.fixture
def model():
    return get_tokenizer_path("piece_bpe_32k.model")


def assert_matches_sentencepiece(docs_df, rows, model, **options):
    tokenizer = SentencePieceProcessor(model_file=model)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    actual = decode(encode(docs_df, model, **options), model).collect()
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids)) for doc_id, ids in expected
    )


@pytest.mark.parametrize("block_bytes", [2**25, 300])
def test_token_ids_and_decoded_text_match_sentencepiece(spark, model, block_bytes):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        ";",
        "the",
        "ing",
        "é",
        "😀",
        "7",
        "<s>",
        "\t",
        "{",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
            for n in range(600)
        ),
    ]
    docs_df = with_conflicting_columns(
        fail_first_task_attempt(create_documents_df(spark, rows))
    )
    assert_matches_sentencepiece(docs_df, rows, model, block_bytes=block_bytes)


def test_encodes_block_spanning_multiple_slices(spark, model):
    rows = [
        (doc_id, " ".join(f"w{(doc_id * 7919 + i) % 50_021}" for i in range(90_000)))
        for doc_id in range(4)
    ]
    assert_matches_sentencepiece(
        create_documents_df(spark, rows).coalesce(1), rows, model
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_empty_corpus_and_null_or_empty_text(spark, model, rows):
    assert_matches_sentencepiece(create_documents_df(spark, rows), rows, model)


def test_null_and_empty_ids_decode_to_null_and_empty(spark, model):
    encoded_df = create_df(spark, [(1, None), (2, [])], "doc_id long, ids array<int>")
    assert collect_by_key(decode(encoded_df, model), "doc_id", "text") == {
        1: None,
        2: "",
    }


def test_rejects_model_with_piece_spanning_word_boundary(spark, model, tmp_path):
    # Deliberately modify one vocabulary piece so that it spans a word boundary.
    invalid_model_path = tmp_path / "altered.model"
    invalid_model_path.write_bytes(
        Path(model).read_bytes().replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="span words"):
        encode(create_documents_df(spark, []), str(invalid_model_path))


def test_round_trip_digests_match_sentencepiece_on_sample_data(spark, model, data_dir):
    tokenizer = SentencePieceProcessor(model_file=model)
    expected = {}
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), tokenizer.decode(ids))
        )
        expected[row["doc_id"]] = len(ids), *digests
    assert (
        collect_by_key(
            subword_round_trip(spark, data_dir),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
