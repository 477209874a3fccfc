"""Books at the samples of one block of samples."""

import numpy as np
import pyarrow as pa

from depthbook.operators import replay


def test_books_of_a_block(monkeypatch):
    """Equal prices rank by insertion, each sample has its own depth, and a side may be empty."""
    monkeypatch.setattr(replay, "CELLS", 4)  # one sample at a time
    spans = [("bid", -5.0, 2, 0, "5.0", 0, 3), ("bid", -5.0, 1, 1, "5", 0, 2), ("bid", -6.0, 3, 0, "6", 1, 2), ("ask", 7.0, 1, 0, "7", 2, 3)]
    rows = [{"file_id": 1, "side": s, "rank": r, "born_line": b, "born_ord": o, "price": p, "qty": "1", "lo": lo, "hi": hi, "sample": None}
            for s, r, b, o, p, lo, hi in spans]
    rows += [{"file_id": 1, "lo": at, "sample": {"line_no": 10 + at, "depth": depth}} for at, depth in ((0, 2), (1, 2), (1, 3), (2, 1))]
    books = replay.books_of_block(pa.Table.from_pylist(rows)).to_pylist()
    assert [[level["price"] for level in b["bids"]] for b in books] == [["5", "5.0"], ["6", "5"], ["6", "5", "5.0"], ["5.0"]]
    assert [[level["price"] for level in b["asks"]] for b in books] == [[], [], [], ["7"]]
    assert np.array_equal([b["sample"]["line_no"] for b in books], [10, 11, 11, 12])
