"""The registry reducer against a plain sequential replay of the change log."""

import pytest

from tessera.plans.registry_jobs import registry_current_versions
from tests.conftest import data_root


def replay(rows):
    """Apply the log one action at a time (the definition the reducer must match)."""
    live = {}  # (name, version) -> dict
    seen = set()
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        name, ver, act = r["name"], r["version"], r["action"]
        stage = r["stage"].strip().lower().capitalize() if r["stage"] else None
        key = (name, ver)
        if act == "register" and ver is not None:
            live[key] = {"stage": stage, "description": None, "run_id": r["run_id"], "last_seq": r["seq"]}
        elif act == "transition" and key in live:
            live[key].update(stage=stage, last_seq=r["seq"])
        elif act == "describe" and ver is not None and key in live:
            if r["description"] is not None:
                live[key].update(description=r["description"], last_seq=r["seq"])
        elif act == "delete" and ver is not None:
            live.pop(key, None)
        elif act == "delete" and ver is None:
            mine = [k for k in live if k[0] == name]
            if all(live[k]["stage"] in ("None", "Archived") for k in mine):
                for k in mine:
                    live.pop(k)
    out = {}
    for (name, ver), s in live.items():
        higher = [v for (n, v), t in live.items() if n == name and t["stage"] == s["stage"] and v > ver]
        out[(name, ver)] = (s["stage"], s["description"], s["run_id"], s["last_seq"], not higher)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_matches_replay(spark, scale):
    root = data_root(scale)
    log = spark.read.parquet(f"{root}/registry_log.parquet").collect()
    want = replay([r.asDict() for r in log])
    got = {(r["name"], r["version"]): (r["stage"], r["description"], r["run_id"], r["last_seq"],
                                       r["is_latest_in_stage"])
           for r in registry_current_versions(spark, root).collect()}
    assert got == want


def test_blocked_model_delete(spark):
    # Made-up log: the model-wide delete at seq 4 finds version 1 in Production and is ignored;
    # the one at seq 6 comes after the archive and removes everything.
    rows = [
        (1, "m", 1, "register", "None", None, "r1"),
        (2, "m", 1, "transition", "PRODUCTION", None, None),
        (3, "m", 2, "register", "none", None, "r2"),
        (4, "m", None, "delete", None, None, None),
        (5, "m", 1, "transition", "archived", None, None),
        (6, "m", None, "delete", None, None, None),
        (7, "n", 1, "register", "Staging", None, "r3"),
        (8, "n", 1, "describe", None, "first", None),
        (9, "n", None, "delete", None, None, None),
    ]
    import datetime as dt

    df = spark.createDataFrame(
        [(s, dt.datetime(2024, 1, 1), n, v, a, st, d, r) for s, n, v, a, st, d, r in rows],
        "seq long, event_time timestamp, name string, version int, action string, stage string, "
        "description string, run_id string")
    from tessera.operators.registry import current_versions

    got = {(r["name"], r["version"]): (r["stage"], r["description"]) for r in current_versions(df).collect()}
    assert got == {("n", 1): ("Staging", "first")}
