"""What Python workers keep and need at once stays small beside an executor's memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cohortcast.llm.similar_sets import HISTOGRAM_BINS, within_reach
from cohortcast.llm.text_arrays import RunMemo


def test_a_full_memo_takes_few_bytes_a_key():
    pick = np.random.default_rng(3)
    batches = [np.unique(pick.integers(0, 1 << 63, 5_000).astype(np.uint64) * np.uint64(2)) for _ in range(40)]
    tracemalloc.start()
    memo, known = RunMemo(500_000), {}
    for keys in batches:
        new = keys[memo.unknown(keys)][::-1]  # in any order
        lengths = (new % np.uint64(3)).astype(np.int64)
        memo.add(new, np.repeat(new, lengths).astype(np.uint32), lengths)
        assert len(memo.unknown(keys)) == 0
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 50 * sum(map(len, batches))
    for keys in (batches[0], np.sort(np.concatenate([batches[7][::9], batches[31][::7]]))):
        order = pick.permutation(len(keys))
        values, bounds = memo.take(keys, order)
        for i, key in enumerate(keys[order].tolist()):
            assert values[bounds[i] : bounds[i + 1]].tolist() == [key & 0xFFFFFFFF] * (key % 3)


def test_a_memo_forgets_when_it_is_full():
    memo = RunMemo(4)
    memo.add(np.array([5, 2, 9], np.uint64), np.array([50, 20, 21], np.uint32), np.array([1, 2, 0]))
    assert memo.unknown(np.array([5], np.uint64)).tolist() == []
    assert memo.unknown(np.array([2, 5], np.uint64)).tolist() == [0, 1]


def test_histograms_of_a_large_batch_are_compared_in_little_memory():
    rows, pick = 10_000, np.random.default_rng(4)
    x = pick.integers(0, 3, (rows, HISTOGRAM_BINS)).astype(np.uint8)
    y = x.copy()
    y[::2, :400] += 1
    sizes = x.sum(axis=1, dtype=np.int64), y.sum(axis=1, dtype=np.int64)
    batch = pa.RecordBatch.from_arrays([pa.array([h.tobytes() for h in x], pa.binary()), pa.array([h.tobytes() for h in y], pa.binary()), *map(pa.array, sizes)], names=["histogram_a", "histogram_b", "size_a", "size_b"])
    tracemalloc.start()
    kept = within_reach(batch, 80).to_pylist()
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept == [i % 2 == 1 for i in range(rows)]
    assert most < 20e6
    assert within_reach(batch.slice(0, 0), 80).to_pylist() == []
