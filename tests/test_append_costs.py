"""Tests for append overhead as a table grows."""

from __future__ import annotations

from unittest.mock import Mock

from shelfscan.sources import paths
from shelfscan.sources.tables import AppendTable


def test_repeated_appends_list_table_files_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        paths, "is_partitioned", listing_spy := Mock(wraps=paths.is_partitioned)
    )
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for _ in range(3):
        table.append(spark.range(2))
    assert (table.read().count(), listing_spy.call_count) == (6, 1)
