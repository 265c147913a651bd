import json
import random
import struct
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from intentloop.llm.corpus import tokenizer_path
from intentloop.llm.pieces import model_file
from intentloop.llm.pieces.backend import build_tokenizer
from intentloop.llm.pieces.coding import PieceCodec
from intentloop.llm.pieces.model_file import PieceModel
from intentloop.llm.queries import PIECE_MODEL, document_pieces
from intentloop.sources.formats import create_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_rows

FRAGMENTS = [
    *"abct é1\n\t▁😀漢ﬁＡ",
    " " * 7,
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
    "=====",
    "...",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def field(number, value):
    """Serialize a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def build_unigram_model(byte_fallback, normalizer_spec=b""):
    """Build a small serialized unigram model with scores chosen to avoid ties."""
    vocab = [
        *"▁abcthefing<>",
        "▁a",
        "ab",
        "abc",
        "▁the",
        "the",
        "ing",
        "ca",
        "fi",
        "▁t",
        "he",
    ]
    pieces = [("<unk>", 0.0, model_file.UNKNOWN), ("<s>", 0.0, model_file.CONTROL)]
    pieces += [
        (f"<0x{b:02X}>", 0.0, model_file.BYTE) for b in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -random.Random(text).uniform(2, 9), model_file.NORMAL) for text in vocab
    ]
    piece_fields = [
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    ]
    return (
        b"".join(piece_fields)
        + field(2, field(35, int(byte_fallback)))
        + field(3, normalizer_spec)
    )


@cache
def both_libraries(name):
    pretrained_proto = tokenizer_path(PIECE_MODEL).read_bytes()
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model_proto = {
        "bpe": pretrained_proto,
        "bpe without a prefix": pretrained_proto + field(3, field(3, 0)),
        "unigram": build_unigram_model(False),
        "unigram with bytes": build_unigram_model(True, field(4, 0)),
        "unigram with NFKC": build_unigram_model(
            True, nfkc + field(3, 1) + field(4, 1) + field(5, 1)
        ),
    }[name]
    return build_tokenizer(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize(
    "name",
    [
        "bpe",
        "bpe without a prefix",
        "unigram",
        "unigram with bytes",
        "unigram with NFKC",
    ],
)
@settings(deadline=None, max_examples=300, derandomize=True)
@given(text=TEXTS)
def test_rebuilt_tokenizer_matches_sentencepiece(name, text):
    rebuilt, reference = both_libraries(name)
    ids = reference.encode(text)
    assert rebuilt.encode(text).ids == ids
    assert rebuilt.decode(ids) == (reference.decode(ids) if ids else "")


def test_rejects_invalid_or_unsupported_model_files():
    pretrained_proto = tokenizer_path(PIECE_MODEL).read_bytes()
    for content in (
        b"",
        b'{"model": {}}',
        pretrained_proto[:1001],
        pretrained_proto + field(2, field(3, 4)),
    ):
        with pytest.raises(ValueError):
            build_tokenizer(PieceModel.parse(content))


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, tokenizer_path(PIECE_MODEL))


def test_round_trip_preserves_edge_case_and_long_texts(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        "  <s> lead",
        generate_text(random.Random(1), 100_000).replace(",", " ,  "),
    ]
    texts += [
        "".join(random.Random(seed).choices(FRAGMENTS, k=9)) for seed in range(500)
    ]
    texts = [text and text.replace("▁", " ") for text in texts]
    encoded_df = codec.encode(documents(spark, texts, [None, 1, 1] * 200))
    rows = collect_rows(encoded_df.withColumn("text", codec.decode(F.col("ids"))))
    assert sorted(row["text"] for row in rows) == sorted(text or "" for text in texts)
    for row in rows:
        assert row["ids"] == both_libraries("bpe")[1].encode(row["text"])
        assert (row["n_tokens"], row["parity"], row["round_trip"]) == (
            len(row["ids"]),
            True,
            True,
        )


def test_verification_detects_parity_and_round_trip_mismatches(spark, codec):
    assert codec.encode(documents(spark, ["a▁b"])).first()[-2:] == (True, False)
    assert codec.encode(documents(spark, ["a"]), verify=False).first()[-2:] == (
        None,
        None,
    )
    faulty_codec = PieceCodec(spark, tokenizer_path(PIECE_MODEL))
    tokenizer_config = json.loads(faulty_codec.rebuilt.value)
    tokenizer_config["model"]["merges"].remove(["▁", "a"])
    faulty_codec.rebuilt = spark.sparkContext.broadcast(json.dumps(tokenizer_config))
    encoded_df = faulty_codec.encode(
        documents(spark, ["it is a cow", "it is the cow"]).coalesce(1)
    )
    assert encoded_df.select("parity", "round_trip").collect() == [
        (False, True),
        (True, True),
    ]


def test_round_trip_check_detects_faulty_rebuilt_decoder(spark):
    faulty_codec = PieceCodec(spark, tokenizer_path(PIECE_MODEL))
    tokenizer_config = json.loads(faulty_codec.rebuilt.value)
    tokenizer_config["decoder"]["decoders"].remove({"type": "ByteFallback"})
    faulty_codec.rebuilt = spark.sparkContext.broadcast(json.dumps(tokenizer_config))
    encoded_df = faulty_codec.encode(documents(spark, ["one line", "two\nlines"])).sort(
        "doc_id"
    )
    assert encoded_df.select("parity", "round_trip").collect() == [
        (True, True),
        (True, False),
    ]


def test_decode_handles_control_out_of_range_and_null_ids(spark, codec):
    id_lists = [[1, 264, 2], [], None, [264, None], [-1], [32_000]]
    df = create_df(spark, [{"ids": ids} for ids in id_lists], "ids array<int>")
    decoded = [row[0] for row in df.select(codec.decode(F.col("ids"))).collect()]
    assert decoded == ["a", "", None, None, None, None]


def test_encode_handles_empty_input(spark, codec):
    assert codec.encode(documents(spark, [])).isEmpty()


def test_sample_documents_pass_parity_and_round_trip_checks(spark, tiny):
    assert document_pieces(spark, tiny).groupBy(
        "parity", "round_trip"
    ).count().collect() == [
        (True, True, spark.read.parquet(f"{tiny}/documents.parquet").count())
    ]
