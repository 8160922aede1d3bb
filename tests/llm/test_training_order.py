import random

import numpy as np
import pytest

from tagpulse.llm.byte_pairs import encode_documents
from tagpulse.llm.training_order import END_OF_TEXT, new_folder, pack_sequences, permute, read_training_order, write_training_order


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1_000, 4_097])
def test_slots_are_a_permutation(size):
    slots = permute(np.arange(size), size, key=3)
    assert sorted(slots.tolist()) == list(range(size))
    if size > 60:
        assert (slots != permute(np.arange(size), size, key=4)).any()


def test_shards_hold_every_token_in_place(spark, make_docs, sentence):
    rng = random.Random(8)
    docs = make_docs([sentence(rng, rng.randrange(0, 200)) for _ in range(60)] + [None])
    folder = new_folder(spark)
    places = {row.slot: row for row in write_training_order(docs, folder, length=32, per_shard=16).collect()}
    stored = {row.slot: row.ids for row in read_training_order(spark, folder, 32, 16).collect()}
    assert sorted(places) == sorted(stored) == list(range(len(places)))
    assert {d for row in places.values() for d in row.doc_ids} == set(range(61))
    assert all(row.byte_offset == row.slot % 16 * 65 and row.shard == row.slot // 16 for row in places.values())
    ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in encode_documents(docs).collect()])
    tokens = np.concatenate(list(stored.values()))
    assert sorted(tokens[tokens != END_OF_TEXT]) == sorted(ids)
    later = read_training_order(spark, folder, 32, 16, first_slot=40).collect()
    assert {row.slot: row.ids for row in later} == {slot: ids for slot, ids in stored.items() if slot >= 40}


def test_odd_rows(spark, odd_docs, no_docs):
    places = write_training_order(odd_docs, new_folder(spark), length=64)
    assert {d for row in places.collect() for d in row.doc_ids} == {None, 1, 2, 3, 4, 5, 6, 7}
    assert write_training_order(no_docs, new_folder(spark)).count() == 0


def test_ids_over_16_bits_are_refused(spark):
    encoded = spark.createDataFrame([(1, np.array([70_000], "<u4").tobytes())], "doc_id long, ids binary")
    with pytest.raises(Exception, match="16 bits"):
        pack_sequences(encoded, 4).collect()
