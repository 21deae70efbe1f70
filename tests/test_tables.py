"""Declared table schemas agree with the Parquet files they read."""

from __future__ import annotations

import os

import pytest

from eventweave.sources.tables import SCHEMAS, read_table, table_path
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_declared_schema_matches_files(spark, scale, name):
    data_dir = os.path.join(data_root(), scale)
    if not os.path.exists(table_path(data_dir, name)):
        pytest.skip(f"no {name} in {scale}")
    declared = read_table(spark, data_dir, name)
    inferred = spark.read.parquet(table_path(data_dir, name))
    assert [(f.name, f.dataType) for f in declared.schema] == [
        (f.name, f.dataType) for f in inferred.schema
    ]
    assert declared.count() == inferred.count()
