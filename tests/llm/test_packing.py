"""Tests that sequence packing preserves tokens, respects limits and is as dense as best-fit."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from callrank.llm import packing, queries
from callrank.llm.packing import Capacity, SequencePacker
from tests.llm import made_up
from tests.support import read_rows, records


def lengths_by_sequence(rows: list[dict]) -> list[list[int]]:
    """Return the chunk lengths in each sequence, asserting that the chunks are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    return list(sequences.values())


def pieces(spark, lengths):
    rows = [(i, 0, length, -1) for i, length in enumerate(lengths)]
    return made_up.table(
        spark, rows, "doc_id long, piece int, length long, offset long"
    )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_respects_capacity_limits_in_every_shard(spark, rule):
    rng = random.Random(1)
    lengths = [rng.choice([1, 1, 7, rng.randint(1, 100)]) for _ in range(900)]
    capacity = Capacity(tokens=100, documents=5, attention=0.4, rule=rule)
    packed = records(
        packing.pack(pieces(spark, lengths), capacity, pieces_per_shard=100)
    )
    assert sorted((row["doc_id"], row["length"]) for row in packed) == list(
        enumerate(lengths)
    )
    assert {row["shard"] for row in packed} == {"kept"}
    for chunk_lengths in lengths_by_sequence(packed):
        assert sum(chunk_lengths) <= 100 and len(chunk_lengths) <= 5
        assert (
            len(chunk_lengths) == 1
            or sum(length**2 for length in chunk_lengths) <= 4000
        )


@pytest.mark.parametrize(
    ("rule", "place"), [("residual_norm", (0, 8)), ("dot_product", (1, 6))]
)
def test_rule_selects_best_fit_or_worst_fit_sequence(rule, place):
    packer = SequencePacker(Capacity(tokens=10, rule=rule))
    assert [packer.place(length) for length in (8, 6, 2)] == [(0, 0), (1, 0), place]


def test_rejects_invalid_capacity_and_oversized_chunks():
    for kwargs in ({"rule": "first"}, {"documents": 0}):
        with pytest.raises(ValueError):
            Capacity(**kwargs)
    with pytest.raises(ValueError, match="cut it first"):
        SequencePacker(Capacity(tokens=10)).place(11)


def test_sequences_preserve_tokens_of_edge_case_rows(spark):
    rows = [(0, None), (1, 0), (2, 7), (3, 8), (4, 15), (5, 100), (5, 100), (None, 3)]
    ids = np.arange(2, 200, dtype="<u4")
    encoded = [(doc_id, None if n is None else ids[:n].tobytes()) for doc_id, n in rows]
    chunks = packing.split_documents(
        made_up.table(spark, encoded, "doc_id long, token_ids binary"), 8, 1
    )
    actual = []
    for row in records(
        packing.assemble_sequences(packing.pack(chunks, Capacity(tokens=8)))
    ):
        parts = np.split(np.frombuffer(row["token_ids"], "<u4"), row["offsets"][1:])
        actual += [
            (doc_id, part.tolist()) for doc_id, part in zip(row["doc_ids"], parts)
        ]
    docs = [(doc_id, [*range(2, (n or 0) + 2), 1]) for doc_id, n in rows]
    expected = [
        (doc_id, ids[i : i + 8]) for doc_id, ids in docs for i in range(0, len(ids), 8)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_downstream_filter_does_not_change_placement(spark):
    packed = packing.pack(pieces(spark, range(1, 60)), Capacity(tokens=64))
    expected = [row for row in packed.collect() if row.doc_id == 3]
    assert packed.where("doc_id = 3").collect() == expected
    assert packing.pack(pieces(spark, [])).count() == 0


def test_job_packs_all_chunks_near_optimally(spark, sample_dir, library_tokenizer):
    actual = records(queries.packed_documents(spark, sample_dir))
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        ids = [*library_tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = np.array(ids[start : start + 4096], "<u4")
            expected.append(
                (doc["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
    assert sorted(tuple(row.values())[:5] for row in actual) == sorted(expected)
    sizes = [sum(chunk_lengths) for chunk_lengths in lengths_by_sequence(actual)]
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_distributes_skewed_key_across_partitions(spark, doc_id):
    chunks = spark.range(3000).selectExpr(
        f"if(id % 3 = 0, {doc_id}, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 9, id) AS length",
    )
    packed = packing.pack(chunks, pieces_per_shard=200)
    placements = packed.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(placements) == 3000 and placements.task.value_counts().max() < 300
    for _, sequence in placements.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset + sequence.length == sequence.length.cumsum()).all()
        assert sequence.length.sum() <= 4096
