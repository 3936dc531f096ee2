import numpy as np
import pyarrow as pa

from keelson.llm import packing


def test_dealt_rows_come_back_whole_and_by_key():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 300, 5000).astype(np.uint64) << np.uint64(50)
    values, low = rng.normal(size=5000), np.full(5000, np.iinfo(np.int64).min)
    rows = pa.Table.from_batches([packing.deal(keys, 7, keys, values, low)])
    got, back, least = packing.together(rows, 3)
    assert sorted(zip(got.view(np.uint64), back.view(float))) == sorted(zip(keys, values)) and (least == low).all()
    parts = [set(columns[0]) for _, columns in packing.blocks(rows, 3)]
    assert len(parts) == 7 and sum(map(len, parts)) == len(set(keys))
    assert packing.deal(keys[:0], 7, keys[:0]).num_rows == 0


def test_finder_knows_places_and_strangers():
    rng = np.random.default_rng(2)
    for n in (0, 1, 5, 10_000):
        numbers = np.unique(rng.integers(0, 2**64 - 1, n, np.uint64))
        others = np.setdiff1d(np.append(rng.integers(0, 2**64 - 1, 100, np.uint64), np.uint64(0)), numbers)
        find = packing.finder(numbers)
        assert (find(numbers) == np.arange(len(numbers))).all() and (find(others) == len(numbers)).all()
