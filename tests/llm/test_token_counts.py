import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers.models import Unigram

from meterbook.llm.token_counts import DEFAULT_MODEL, TokenCounter, with_token_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows


def load_default_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def build_small_model(scores: dict[str, float], use_bpe: bool) -> bytes:
    """Build a serialized SentencePiece model protobuf containing ``<unk>`` and the given pieces."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    model_type = b"\x12\x02\x18%c" % (2 if use_bpe else 1)
    return (
        encode_piece("<unk>", 0, 2)
        + b"".join(encode_piece(text, score, 1) for text, score in scores.items())
        + model_type
    )


def reference_token_counts(model: bytes, texts: list) -> list[int]:
    """Count tokens using a ``tokenizers`` Unigram model with the same pieces and scores."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(processor.get_piece_size())
    ]
    unigram = Unigram(pieces, processor.unk_id(), byte_fallback=True)
    return [len(unigram.tokenize(processor.normalize(text or ""))) for text in texts]


@pytest.mark.parametrize("seed", range(30))
@pytest.mark.parametrize("merging", [False, True])
def test_tie_breaking_and_unknown_tokens_match_sentencepiece(merging, seed):
    rng = random.Random(seed)
    pieces = {
        "".join(rng.choices("abé" + "▁" * (seed % 2), k=rng.randint(1, 4)))
        for _ in range(25)
    } | {"▁", "▁a"}
    model = build_small_model(
        {piece: -len(piece) - rng.randint(0, 1) for piece in sorted(pieces)}, merging
    )
    texts = [
        "".join(rng.choices("aabbé  ?😀", k=rng.randint(0, 30))) for _ in range(200)
    ]
    encoded = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert TokenCounter(model).count(pa.array(texts))[0].tolist() == list(
        map(len, encoded)
    )


def test_document_token_counts_match_reference_tokenizers(spark):
    texts = (
        pq.read_table(f"{data_folder('sf0.001')}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
        + ["a▁ ▁b   c"]
    )
    docs_df = with_conflicting_columns(documents(spark, texts))
    counts_df = with_token_counts(docs_df)
    assert counts_df.columns == [*docs_df.columns, "n_tokens", "n_merged_tokens"]
    _, merged_counts, unigram_counts = map(
        list,
        zip(*collect_sorted_rows(counts_df, "doc_id", "n_merged_tokens", "n_tokens")),
    )
    encoder = sentencepiece.SentencePieceProcessor(model_proto=load_default_model())
    assert merged_counts == [len(encoder.encode(text or "")) for text in texts]
    assert unigram_counts == reference_token_counts(load_default_model(), texts)


def test_handles_duplicate_rows_and_empty_input(spark):
    counts_df = with_token_counts(documents(spark, [(None, "the")] * 2))
    assert (
        collect_sorted_rows(counts_df, "n_merged_tokens", "n_tokens")
        == [(1, *reference_token_counts(load_default_model(), ["the"]))] * 2
    )
    assert with_token_counts(documents(spark, [])).isEmpty()
