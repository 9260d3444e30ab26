"""A keyed store after runs that stopped midway."""

import pytest

from almanac.plans.store import KeyedStore


def contents(store):
    return {(r.k, r.v) for r in store.read().collect()}


def test_a_stopped_run_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    store = KeyedStore(spark, str(tmp_path / "table"), ["k"], ["at"], buckets=4)
    first = spark.createDataFrame([(i, f"a{i}", 1) for i in range(20)], "k long, v string, at int")
    store.upsert(first)
    before = contents(store)
    changed = spark.createDataFrame([(3, "b3", 2), (5, "old", 0), (99, "new", 1)], "k long, v string, at int")
    for step in (store.upsert, store.overwrite):
        with monkeypatch.context() as stop:
            stop.setattr(store, "_commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                step(changed)
        assert contents(store) == before
    store.upsert(changed)
    store.upsert(changed)
    assert contents(store) == before - {(3, "a3")} | {(3, "b3"), (99, "new")}
    store.replace_groups(changed.limit(0), ["k"], changed.select("k"))
    assert contents(store) == {x for x in before if x[0] not in (3, 5)}
    store.overwrite(changed)
    assert contents(store) == {(3, "b3"), (5, "old"), (99, "new")}
