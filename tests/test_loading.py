"""Tests for reading CSV exports and lookups. All file contents, valid or corrupt, are synthetic."""

import csv
import gzip
import io
import os
import random
from datetime import date
from pathlib import Path

import pytest

from starmart.operators.frames import create_literal_df
from starmart.sources import tables
from starmart.sources.archive import restore_exports
from starmart.sources.files import list_files
from tests.builders import instant
from tests.comparison import rows

LOADED_AT = instant("2024-03-15T22:00:00")


def write_files(folder: Path, contents: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_bytes(
            (gzip.compress if name[-3:] == ".gz" else bytes)(text.encode())
        )
    return str(folder)


def test_listing_many_files_uses_few_py4j_calls(spark, tmp_path, monkeypatch):
    expected = {}
    for n in range(300):
        folder = write_files(
            tmp_path / f"d [{n}]", {"é %20\n.csv": "x" * n, "_SUCCESS": ""}
        )
        expected[f"file:{folder}/é %20\n.csv"] = n
    write_files(tmp_path / "_unfinished", {"a.csv": ""})
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        calls.append(command[0])
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    actual = list_files(spark, str(tmp_path))
    assert 0 < calls.count("c") < 100
    del actual[f"file:{tmp_path}/_unfinished"]
    assert actual == expected


def test_restore_writes_exactly_one_file_per_archived_export(spark, tmp_path):
    archive = [(1, "a.gz", LOADED_AT, "é\r\n"), *[(2, "../b", LOADED_AT, "twice")] * 20]
    restore_exports(
        create_literal_df(spark, archive, tables.EXPORT_FILES.schema),
        f"{tmp_path}/in box",
    )
    actual = [file.read_bytes() for file in sorted((tmp_path / "in box").iterdir())]
    assert actual == [f"{body}\n".encode() for *_, body in archive]
