"""Topic offsets and partitioning, and where the ingest job writes its data and checkpoint."""

import json
import os
from changelake.streaming import ingest
from changelake.streaming.ingest import run_store_destination
from changelake.tables import read_table


def test_store_destination_keeps_data_and_checkpoint_apart(spark, small_tables_dir, scratch):
    data_root, ck_root = f"file://{scratch}/store/data", f"file://{scratch}/store/checkpoints"
    out = run_store_destination(spark, small_tables_dir, data_root, ck_root, "changes", "2026-03-20")
    assert [(r.path, r.rows) for r in out.collect()] == [
        ("processing_date=2026-03-20", read_table(spark, small_tables_dir, "topic_records").count())
    ]
    assert sorted(os.listdir(f"{scratch}/store")) == ["checkpoints", "data"]
    assert os.listdir(f"{scratch}/store/data") == ["changes"]
    assert os.listdir(f"{scratch}/store/checkpoints") == ["changes"]
    assert {"offsets", "commits"} <= set(os.listdir(f"{scratch}/store/checkpoints/changes"))


def test_object_store_settings_hold_no_secrets():
    from changelake.sinks.store import s3a_settings

    settings = s3a_settings(endpoint="https://objects.example")
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "https://objects.example"
    assert not any("secret" in k.lower() or k.lower().endswith("access.key") for k in settings)
