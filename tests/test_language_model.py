"""Test sentiment labeling with an ONNX export, using a tiny synthetic model and vocabulary."""

import numpy as np
import pytest

from shelfscope.jobs.labeling import label_extract
from shelfscope.models.language_model import MODEL_FILE, TOKENIZER_FILE, LanguageModel
from tests.support import make_dated_reviews, review, rows

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# (negative, positive) logits per token. The large [PAD] logit exposes any unmasked padding.
LOGITS = {
    "[PAD]": (50, 0),
    "[UNK]": (0, 0),
    "[CLS]": (0, 0),
    "good": (0, 20),
    "bad": (20, 0),
}
FLOAT, INT64 = 1, 7


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        high, low = divmod(number, 128)
        return bytes([low + 128]) + encode_varint(high) if high else bytes([low])

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_logit_sum_model() -> bytes:
    """Build a serialized ONNX model that sums the logits of the unmasked tokens."""

    def make_value_info(name: str, elem_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    def make_node(
        op_type: str, inputs: list[str], output: str, *attributes: bytes
    ) -> bytes:
        fields = [(1, name) for name in inputs] + [
            (5, attribute) for attribute in attributes
        ]
        return encode_protobuf(*fields, (2, output), (4, op_type))

    logit_bytes = np.array(list(LOGITS.values()), "<f4").tobytes()
    cast_attr = encode_protobuf((1, "to"), (3, FLOAT), (20, 2))
    equation_attr = encode_protobuf((1, "equation"), (4, "btl,bt->bl"), (20, 3))
    graph = encode_protobuf(
        (1, make_node("Gather", ["table", "input_ids"], "each")),
        (1, make_node("Cast", ["attention_mask"], "mask", cast_attr)),
        (1, make_node("Einsum", ["each", "mask"], "logits", equation_attr)),
        (
            5,
            encode_protobuf(
                (1, len(LOGITS)), (1, 2), (2, FLOAT), (8, "table"), (9, logit_bytes)
            ),
        ),
        (11, make_value_info("input_ids", INT64)),
        (11, make_value_info("attention_mask", INT64)),
        (12, make_value_info("logits", FLOAT)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 17))))


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    model_dir = tmp_path_factory.mktemp("classifier")
    vocabulary = {token: token_id for token_id, token in enumerate(LOGITS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", vocabulary["[CLS]"])]
    )
    tokenizer.enable_truncation(3)
    tokenizer.save(str(model_dir / TOKENIZER_FILE))
    (model_dir / MODEL_FILE).write_bytes(build_logit_sum_model())
    return str(model_dir)


def test_labels_extract_with_onnx_model(spark, model):
    expected = {
        "good": "positive",
        "so so so bad": "negative",
        "so so": "neutral",
        None: "neutral",
    }
    extract_df = make_dated_reviews(
        spark, *(review(reviewText=text) for text in expected)
    ).coalesce(1)
    assert (
        dict(rows(label_extract(extract_df, model), "reviewText", "sentiment"))
        == expected
    )


def test_scores_long_text_without_truncation(spark, model):
    extract_df = make_dated_reviews(
        spark, review(reviewText="good " * 100 + "bad " * 300)
    )
    scored_df = LanguageModel(model, window_tokens=5).with_positive_chance(extract_df)
    assert rows(scored_df, "p_positive") == [(pytest.approx(0.25),)]
