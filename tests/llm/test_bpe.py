from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm import bpe
from tests.llm.odd_rows import TEXTS, no_documents, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_lexicon_knows_exactly_its_words(tmp_path):
    words = ["tap", "taps", "top", "tops", "stop", "stops", " the", "é", "a"]
    file = tmp_path / "lexicon"
    file.write_bytes(bpe.compile_lexicon({word.encode(): [len(word), i] for i, word in enumerate(words)}))
    lexicon = bpe.Lexicon(str(file))
    ranks = lexicon.ranks([word.encode() for word in [*words, "ta", "tapsx", "", "zz", "stopped and more"]]).tolist()
    assert sorted(ranks[:9]) == list(range(9)) and ranks[9:] == [-1] * 5
    for i, (word, rank) in enumerate(zip(words, ranks, strict=False)):
        assert lexicon.ids[lexicon.offsets[rank]:lexicon.offsets[rank + 1]].tolist() == [len(word), i]
    assert len(lexicon.keys) < len("".join(words))


def test_ids_and_texts_match_the_tokenizer(spark):
    docs = odd_documents(spark)
    extra = spark.createDataFrame([(20, "՘x \U0001fc3b tabs\t\t x y  \x1c 's 12ab  \n\n end ")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(extra)
    tokenizer = Tokenizer.from_file(PATH)
    for size in (5, 1000):
        lexicon = bpe.share_lexicon(docs, PATH, size)
        rows = bpe.decode(bpe.encode(docs, PATH, lexicon), PATH).collect()
        texts = [text or "" for _, text in TEXTS] + [extra.first()["text"]]
        expected = sorted((tokenizer.encode(text, add_special_tokens=False).ids, text) for text in texts)
        assert sorted((r["ids"], r["decoded"]) for r in rows) == expected
        at_once = bpe.encode(docs, PATH, lexicon, with_decoded=True).collect()
        assert sorted(at_once, key=str) == sorted(rows, key=str)


def test_blocks_keep_every_row_in_order(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 10)
    texts = ["abc", "", "d" * 35, "e", "fghijklmn", "é" * 6, ""]
    cut = [block["text"].to_pylist() for block in bpe.blocks(pa.RecordBatch.from_pydict({"text": texts}))]
    assert sum(cut, []) == texts and len(cut) > 2 and all(len("".join(block[1:]).encode()) < 10 for block in cut)


def test_an_empty_table(spark):
    docs = no_documents(spark)
    assert bpe.encode(docs, PATH, bpe.share_lexicon(docs, PATH)).count() == 0


def test_words_are_looked_up_once(tmp_path, monkeypatch):
    file = tmp_path / "lexicon"
    file.write_bytes(bpe.compile_lexicon({b"the": Tokenizer.from_file(PATH).encode("the").ids}))
    encoder, asked = bpe.Encoder(PATH, str(file)), []
    ranks = encoder.lexicon.ranks
    monkeypatch.setattr(encoder.lexicon, "ranks", lambda words: asked.extend(words) or ranks(words))
    assert encoder.encode(["the stop"]) == encoder.encode(["the stop"])
    assert sorted(asked) == [b" stop", b"the"]
