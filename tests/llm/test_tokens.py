import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwave.llm import tokens
from shelfwave.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import generate_text


def test_token_ids_match_reference_despite_cache_collisions_and_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "_STORE_BYTES", 2000)
    vocabulary = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_text(
        encoding="utf-8"
    )
    encoder = tokens.TextEncoder(vocabulary)
    reference_tokenizer = Tokenizer.from_str(vocabulary)
    for seed in range(30):
        texts = [generate_text(seed % 4, 60), None, "Été, it's OVER!!!!!!!!!!", ""][
            seed % 4 :
        ]
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
