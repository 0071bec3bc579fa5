from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import pack
from tests.llm.odd_rows import TEXTS, no_documents, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("length", [16, 4096])
def test_pieces_rebuild_every_document_and_fill_every_sequence(spark, length):
    rows = pack(odd_documents(spark).repartition(3), PATH, length).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for _, text in TEXTS)
    places = sorted((r["sequence_id"], r["offset"], r["length"], r["start"], r["doc_tokens"], r["ids"]) for r in rows)
    assert [s * length + o for s, o, *_ in places] == [sum(p[2] for p in places[:i]) for i in range(len(places))]
    assert all(offset + size <= length for _, offset, size, *_ in places)
    found, document = [], []
    for _, _, size, start, total, ids in places:
        assert start == len(document) and size == len(ids) // 4
        document += np.frombuffer(ids, "<u4").tolist()
        if len(document) == total:
            found.append(document)
            document = []
    assert sorted(found) == expected and not document


def test_an_empty_table_has_no_pieces(spark):
    assert pack(no_documents(spark), PATH).count() == 0
