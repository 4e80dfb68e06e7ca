from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardlens.llm.encoding import tokenizer_file
from cardlens.llm.packing import hilbert_keys, packed_documents


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_by_steps_of_one(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions, indexing="ij"), axis=-1).reshape(-1, dimensions)
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    path = grid[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_each_id_lies_in_one_piece(spark):
    texts = [None, "", "one", "long text " * 6000, *["same words here"] * 40, *[f"text number {i} " * (i % 60) for i in range(300)]]
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(7, "a repeated id", -1), (7, "a repeated id", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    pieces = packed_documents(docs).collect()
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = sorted((d, *plain.encode(t or "", add_special_tokens=False).ids, 2) for d, t, _ in rows)

    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 4096 or end < 4096 and end & (end - 1) == 0
    repeated = documents.pop(7)
    found = [(d, *[i for _, ids, _ in sorted(parts) for i in ids]) for d, parts in documents.items()]
    assert sorted(found) == [e for e in expected if e[0] != 7]
    assert sum(len(ids) for _, ids, _ in repeated) == sum(len(e) - 1 for e in expected if e[0] == 7)


def test_like_texts_become_neighbours(spark):
    def text(kind, i):
        return " ".join(f"{kind}{(i * 7 + j) % 30}" for j in range(200))

    docs = spark.createDataFrame([(i, text("alpha" if i % 2 else "omega", i)) for i in range(200)], "doc_id long, text string")
    shared = defaultdict(set)
    for p in packed_documents(docs).select("sequence_id", "doc_id").collect():
        shared[p.sequence_id].add(p.doc_id % 2)
    assert sum(len(kinds) == 1 for kinds in shared.values()) > 0.8 * len(shared)


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
