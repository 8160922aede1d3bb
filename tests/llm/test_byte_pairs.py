import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tagpulse.llm import byte_pairs
from tagpulse.llm.byte_pairs import decode_documents, distinct_chunks, encode_documents, encode_in_one_call

PIECES = ["don't", " ", "  ", "\n\n", "x" * 90, "été", "'", "re", "123", "!?", " 　 ", "漢字", "\U0001f600", "\U00031350", "\t", "a b"]


def expected(text):
    with open(byte_pairs.default_ranks_path(), "rb") as file:
        ranks = byte_pairs.parse_ranks(file.read())
    encoding = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary(text or "")


def test_short_and_chunked_texts_match_the_whole_text_encoding(make_docs):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.choice([3, 40, 200]))) for _ in range(60)] + [None, "", " ", "y" * 500, " " * 300 + "z"]
    docs = make_docs([*texts, texts[0], texts[1]])
    rows = decode_documents(encode_documents(docs, chunk_chars=64, overlap=16)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected(row.text)
        assert bytes(row.decoded) == (row.text or "").encode()
    at_once = {(row.doc_id, bytes(row.ids)) for row in encode_in_one_call(docs).collect()}
    assert at_once == {(row.doc_id, bytes(row.ids)) for row in rows}


def test_copies_of_a_long_text_are_cut_once(make_docs):
    text = "".join(random.Random(2).choices(PIECES, k=100))
    docs = make_docs([text] * 50 + [text + "!"])
    chunks = distinct_chunks(docs.withColumn("row_key", F.sha2("text", 256)), 64, 16)
    assert chunks.count() == -(-len(text) // 64) + -(-(len(text) + 1) // 64)
    rows = encode_documents(docs, chunk_chars=64, overlap=16).collect()
    assert len(rows) == 51
    assert all(np.frombuffer(row.ids, "<u4").tolist() == expected(row.text) for row in rows)


def test_long_texts_travel_only_as_chunks(make_docs, capsys):
    encode_documents(make_docs(["a b " * 50]), chunk_chars=64, overlap=16).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Exchange") == 2


def test_odd_rows(odd_docs, no_docs):
    encoded = encode_documents(odd_docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), chunk_chars=500)
    assert encoded.columns == [*odd_docs.columns, "ids"]
    assert encoded.count() == odd_docs.count()
    assert encode_documents(encoded.limit(0)).count() == 0
    assert decode_documents(encode_documents(no_docs)).count() == 0
