"""Relock chains of any length, and cycles."""

from lockdesk.operators.events import lock_chains


def test_long_chain_and_cycle(spark):
    links = [(f"c{i:04d}", f"c{i - 1:04d}") for i in range(1, 200)] + [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("t1", "x2"), ("t2", "t1")]
    events = spark.createDataFrame([(i, a, b, None) for i, (a, b) in enumerate(links)] + [(999, "c0005", None, "c0000")],
                                   "event_id long, lock_id string, prior_lock_id string, chain_id string")
    locks = spark.createDataFrame([(x,) for x in sorted({y for link in links for y in link} | {"alone"})], "lock_id string")
    got = {r.lock_id: (r.root_lock_id, r.depth, r.chain_id_agrees) for r in lock_chains(spark, events, locks).collect()}
    assert got == ({f"c{i:04d}": ("c0000", i, True if i == 5 else None) for i in range(200)}
                   | {"x1": ("x1", 3, None), "x2": ("x1", 3, None), "x3": ("x1", 3, None), "t1": ("x1", 4, None), "t2": ("x1", 5, None),
                      "alone": ("alone", 0, None)})
