"""Tables under a caller's name, and the single steps of the store and topic jobs."""

from __future__ import annotations

import json
import os
import uuid

import pandas as pd
import pytest
from conftest import docs_frame
from clickflow.plans import steps, store, totals


def landing_folders(spark) -> set[str]:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {f for f in os.listdir(folder) if f.startswith("landing_events")}


def test_second_replay_writes_no_landing_table(spark, small_dir):
    name = f"landing_{uuid.uuid4().hex}"
    before = landing_folders(spark)
    first = store.replay_events(spark, small_dir, name).count()
    written = landing_folders(spark)
    assert len(written - before) == 1
    assert store.replay_events(spark, small_dir, name).count() == first
    assert landing_folders(spark) == written
    landed = store.land_events(spark, small_dir, name)
    assert landing_folders(spark) == written
    assert landed.exceptAll(store.land_events(spark, small_dir)).isEmpty() and landed.count() == first


def test_an_event_type_lies_in_few_files(spark):
    lines = docs_frame(spark, [json.dumps({"_id": str(i), "collection": "ab"[i % 2]}) for i in range(400)]).repartition(16)
    name = f"landing_{uuid.uuid4().hex}"
    rows = store.ensure_landing_table(lines, name)
    assert rows.count() == 400 and len(rows.inputFiles()) == 2


def test_totals_are_appended_to_the_named_table(spark, small_dir, tmp_path):
    table = str(tmp_path / "totals")
    once = totals.currency_totals(spark, small_dir, table).count()
    assert once and totals.currency_totals(spark, small_dir, table).count() == 2 * once


def stored_lines(folder: str) -> list[str]:
    rows = pd.read_parquet(os.path.join(folder, "event_docs.parquet"))
    return rows[rows["coll"] == "summary"]["doc"].tolist()


def objects(lines: list[str]) -> list[dict]:
    out = []
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            out.append(value)
    return out


def test_scan_and_count_match_the_export(spark, small_dir):
    lines = stored_lines(small_dir)
    assert sorted(r[0] for r in steps.scan_collection(spark, small_dir).select("doc").collect()) == sorted(lines)
    assert steps.count_records(spark, small_dir).first()[0] == len(objects(lines))


def test_topic_is_read_whole(spark, small_dir):
    want = pd.read_parquet(os.path.join(small_dir, "topic_messages.parquet"))
    got = steps.read_topic(spark, small_dir)
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    positions = sorted((r["partition"], r["offset"], bytes(r["value"] or b"")) for r in got.collect())
    assert positions == sorted((p, o, v or b"") for p, o, v in zip(want["partition"], want["offset"], want["value"], strict=True))


@pytest.mark.parametrize("job", [steps.encode_message, steps.publish_topic])
def test_messages_are_keyless_json_of_six_fields(spark, small_dir, job):
    fields = ["_id", "time_stamp", "current_url", "referrer_url", "collection", "cart_products"]

    def text(document: dict) -> str:
        if isinstance(document.get("_id"), dict) and set(document["_id"]) == {"$oid"}:
            document = document | {"_id": document["_id"]["$oid"].lower()}
        return json.dumps({f: document[f] for f in fields if f in document}, sort_keys=True)

    rows = job(spark, small_dir).select("key", "value").collect()
    assert {r["key"] for r in rows} == {None}
    got = sorted(json.dumps(json.loads(bytes(r["value"]).decode("utf-8")), sort_keys=True) for r in rows)
    assert got == sorted(map(text, objects(stored_lines(small_dir))))
