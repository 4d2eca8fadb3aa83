"""Tests for loading and running an ONNX classifier.

The model in `fixtures` is synthetic. It computes logits by summing the embeddings of the unmasked tokens.
`TOKENS` lists those embeddings in token ID order.
"""

import shutil
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from reviewmill.operators.neural import load_onnx_classifier
from reviewmill.plans import sentiment
from tests.support import assert_same_rows, make_inputs

TOKENS = {
    "[UNK]": (0, 0),
    "[CLS]": (0.25, 0),
    "[SEP]": (0, 0.5),
    "[PAD]": (1000, 1000),
    "good": (0, 1),
    "bad": (6, 0),
}


@pytest.fixture
def model_folder(tmp_path) -> str:
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: index for index, token in enumerate(TOKENS)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    tokenizer.enable_padding(pad_id=3, pad_token="[PAD]", length=16)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    shutil.copy(
        Path(__file__).parent / "fixtures" / "summed_embeddings.onnx",
        tmp_path / "model.onnx",
    )
    return str(tmp_path)


def test_each_window_has_special_tokens_and_padding_is_masked(spark, model_folder):
    texts = ["good good good good bad bad", "Good!", "", None]
    data = make_inputs(
        spark,
        y_businesses=[{"business_id": "y", "name": "Acme Beauty"}],
        y_reviews=[
            {"business_id": "y", "date": "2020-01-01 00:00:00", "text": text}
            for text in texts
        ],
    )
    classified = sentiment.classify_with_pretrained_model(
        spark, data, model_folder, max_tokens=6
    )
    # The long text splits into a six-token window with logits (0.25, 4.5) and a four-token window with (12.25, 0.5).
    assert_same_rows(
        classified.select(
            "text", "negative_logit", "positive_logit", "sentiment_label"
        ),
        [
            (texts[0], 5.05, 2.9, "negative"),
            ("good", 0.25, 1.5, "positive"),
            ("", 0.25, 0.5, "positive"),
        ],
    )


def test_rejects_model_too_large_to_broadcast(spark, model_folder):
    with pytest.raises(ValueError, match="model.onnx"):
        load_onnx_classifier(spark, model_folder, max_file_bytes=100)
