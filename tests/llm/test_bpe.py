import json
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm import queries, texts
from tastemill.llm.bpe import (
    BytePairCodec,
    decode_tokens,
    encode_texts,
    round_trip_texts,
)
from tastemill.llm.texts import get_tokenizer_path
from tastemill.sources.tables import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir

# Synthetic inputs covering unusual whitespace, casing, combining marks, special tokens and overlapping pairs.
EDGE_CASE_BPE_TEXTS = [
    "It's 12,345 o'clock:  WE'LL see\n\n<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ İstanbul ǅ J̌ é ́ ﬁ ẞ 日本語のテキスト 🙂🙂",
    "a  b    c\u0085 d\x1c e　   f  \n",
    "aaaaaaaaaaa !!!!!!!!!!!!! abababababab</w> ",
]
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", "'s", "'", "a", "Σ", "́", "7", "<|endoftext|>", "the", "!"]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[BytePairCodec, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None)
@given(
    batch=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_round_trip_matches_reference_tokenizer(both, batch):
    codec, tokenizer = both
    ids = codec.encoder()(pa.array(batch))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, text) for text in batch
    ]


def test_cache_eviction_does_not_change_encoding(both, monkeypatch):
    monkeypatch.setattr(texts, "MEMO_BYTES", 2_000)
    codec, tokenizer = both
    encode, rng = codec.encoder(), Random(0)
    for text in (generate_text(rng, 40) for _ in range(20)):
        assert encode(pa.array([text])).to_pylist() == [
            reference_round_trip(tokenizer, text)[0]
        ]


def test_round_trip_handles_edge_case_long_and_duplicate_texts(
    spark, both, tiny_limits
):
    codec, tokenizer = both
    rng = Random(1)
    all_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_BPE_TEXTS * 10,
        generate_text(rng, 300_000),
        generate_text(rng, 2_000).replace(" ", ""),
    ]
    docs = with_colliding_columns(documents(spark, all_texts), "token_ids", "decoded")
    expected = [
        (doc_id, "mine", *reference_round_trip(tokenizer, text))
        for doc_id, text in enumerate(all_texts)
    ]
    for result in (
        round_trip_texts(docs, codec),
        decode_tokens(encode_texts(docs, codec), codec),
    ):
        assert result.columns == docs.columns and "Exchange" not in executed_plan(
            result
        )
        assert (
            sorted(
                map(
                    tuple,
                    result.select("doc_id", "row", "token_ids", "decoded").collect(),
                )
            )
            == expected
        )
    assert round_trip_texts(docs.limit(0), codec).count() == 0


def test_decode_skips_invalid_token_ids(spark, both):
    codec, tokenizer = both
    df = spark.createDataFrame(
        [([300, None, -5, 10**6, 160],), (None,), ([],)], "token_ids array<int>"
    )
    decoded = [row.decoded for row in decode_tokens(df, codec).collect()]
    assert decoded == [tokenizer.decode([300, 160]), "", ""]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="white space"):
        BytePairCodec(str(tmp_path / "other.json"))


def test_token_digests_match_reference_on_sample_data(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    folder = data_dir("sf0.001")
    round_trips = {
        row.doc_id: reference_round_trip(tokenizer, row.text)
        for row in table(spark, folder, "documents").collect()
    }
    expected = [
        (
            doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, (ids, decoded) in round_trips.items()
    ]
    assert_rows(queries.token_digests(spark, folder), expected)
