import os

import pytest
from tokenizers import Tokenizer

from tripyard.llm.bpe import ChunkEncoder, definition_of, encode_texts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_text_equal_those_of_the_library(spark, odd_docs, odd_texts, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(file)
    both = {r["doc_id"]: (r["ids"], r["decoded"]) for r in encode_texts(odd_docs, file, at_once=4).collect()}
    for k, text in enumerate(odd_texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert both[k] == (want, library.decode(want, skip_special_tokens=False))


def test_special_tokens_and_small_chunks():
    encoder = ChunkEncoder(definition_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), chunk_bytes=16, words=10, chunks=2)
    texts = ["a<|endoftext|>b  c", "Don't STOP. now!! " * 40, "<|startoftext|> x <|ENDOFTEXT|>", "été... " * 9]
    for _ in range(2):
        assert encoder.encode([t.encode() for t in texts]) == [encoder.ids(t.encode()) for t in texts]


def test_chunks_that_disagree_at_their_cut_are_encoded_as_one():
    encoder = ChunkEncoder(definition_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    encoder.chunks |= {b"un": encoder.ids(b"un"), b"known thing": encoder.ids(b"known thing"), b" x": encoder.ids(b" x")}
    assert encoder.join([b"un", b"known thing", b" x"]) == encoder.ids(b"unknown thing x")
