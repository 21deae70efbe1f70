"""Object-store settings as data, and the file-backed stand-in store."""

from __future__ import annotations

import pytest

from eventweave.sources.object_store import ObjectStore
from eventweave.sources.sinks import write_parquet


def test_settings_follow_endpoint(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "test-access")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "test-secret")
    monkeypatch.delenv("AWS_SESSION_TOKEN", raising=False)
    store = ObjectStore(endpoint="http://objects.test:8333", bucket="events-bucket")
    opts = store.options()
    assert store.uri("clean", "valid") == "s3a://events-bucket/clean/valid"
    assert opts["fs.s3a.endpoint"] == "http://objects.test:8333"
    assert opts["fs.s3a.path.style.access"] == "true"
    assert opts["fs.s3a.connection.ssl.enabled"] == "false"
    assert opts["fs.s3a.access.key"] == "test-access"
    tls = ObjectStore(endpoint="https://store.example:9000", bucket="events-bucket")
    assert tls.options()["fs.s3a.connection.ssl.enabled"] == "true"


def test_missing_credentials_and_bad_bucket(monkeypatch):
    monkeypatch.delenv("AWS_ACCESS_KEY_ID", raising=False)
    monkeypatch.delenv("AWS_SECRET_ACCESS_KEY", raising=False)
    with pytest.raises(RuntimeError):
        ObjectStore(endpoint="http://objects.test:8333", bucket="events-bucket").options()
    with pytest.raises(ValueError):
        ObjectStore(endpoint="http://objects.test:8333", bucket="-events_2026")


def test_file_store_roundtrip(spark, scratch):
    store = ObjectStore(endpoint=f"file://{scratch}", bucket="local-store")
    df = spark.createDataFrame([("click", 3), ("view", 1)], "event_type string, cnt bigint")
    uri = store.uri("counts")
    for _ in range(2):
        write_parquet(df, uri, options=store.options())
    assert sorted(spark.read.parquet(uri).collect()) == sorted(df.collect())


def test_tables_read_from_a_store(spark, scratch, sf0001):
    from eventweave.sources.tables import read_table

    store = ObjectStore(endpoint=f"file://{scratch}", bucket="tables")
    source = read_table(spark, sf0001, "countries")
    write_parquet(source, store.uri("data", "countries.parquet"), options=store.options())
    back = read_table(spark, store.uri("data"), "countries", options=store.options())
    assert back.schema == source.schema and back.count() == 50
