from types import SimpleNamespace

import pyarrow as pa

from lullwatch.llm.arrays import release_memory_after


def test_releases_memory_after_last_batch(monkeypatch):
    batches = [pa.record_batch({"n": [n]}) for n in range(3)]
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append(None))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for batch in release_memory_after(batches):
        events.append(batch)
    assert events == [*batches, None]
