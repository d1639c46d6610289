"""Web-archive packages: round trips, and directories written by another ZIP library."""

from __future__ import annotations

import gzip
import json
import zipfile

import pytest
from pyarrow import fs

from clinicohort.llm import archives


def test_packages_round_trip(spark, tmp_path):
    html = "<p>é" * 5000
    rows = [(f"urn:page:{i}", f"http://a/{i}\n", f"{i}{html}".encode(), None) for i in range(40)]
    rows += [("urn:page:90", None, None, None), ("urn:page:91", "http://b", rows[3][2], "urn:page:3")]
    df = spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string").repartition(2)
    packages = archives.write_packages(df, str(tmp_path / "out"), "2024-01-01T00:00:00Z", package_bytes=1000)
    assert packages.count() > 2
    found = {r["record_id"]: r for r in archives.read_packages(spark, packages, span_bytes=100_000).collect()}
    assert len(found) == len(rows)
    for name, _, payload, refers_to in rows:
        r = found[name]
        assert r["payload_digest"] == archives.payload_digest(payload or b"") and r["payload_bytes"] == len(payload or b"")
        assert (r["record_type"], r["refers_to"]) == (("revisit", refers_to) if refers_to else ("response", None))
        assert r["payload"] is None if refers_to else bytes(r["payload"]) == (payload or b"")
    assert archives.read_packages(spark, packages.limit(0)).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_other_writers(spark, tmp_path, wide):
    path = tmp_path / "a.wacz"
    data = b"".join(gzip.compress(archives.record(f"urn:{i}", "http://x", b"body%d" % i, None, "2024-01-01T00:00:00Z")) for i in range(5))
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"note" * 50
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        with package.open("archive/part.warc.gz", "w", force_zip64=wide) as member:
            member.write(data)
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        start, size, method = archives.directory(file)["archive/part.warc.gz"]
    assert path.read_bytes()[start : start + size] == data and method == 0
    paths = spark.createDataFrame([(str(path),)], "path string")
    assert [bytes(r["payload"]) for r in archives.read_packages(spark, paths).collect()] == [b"body%d" % i for i in range(5)]


def test_zip64_values_are_read(tmp_path, monkeypatch):
    path = tmp_path / "wide.wacz"
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("first", b"x" * 100)
        package.writestr("archive/a.warc", b"y" * 200)
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        start, size, _ = archives.directory(file)["archive/a.warc"]
        assert file.read_at(size, start) == b"y" * 200
    (tmp_path / "no.zip").write_bytes(b"plain")
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "no.zip")) as file, pytest.raises(ValueError):
        archives.directory(file)


@pytest.mark.parametrize("sort", [False, True])
def test_one_index_over_several_archives(spark, tmp_path, sort):
    path, entries = tmp_path / "two.wacz", []
    with zipfile.ZipFile(path, "w") as package:
        for name in ("a", "b"):
            data = b""
            for i in range(20):
                part = gzip.compress(archives.record(f"urn:{name}{i}", "http://x", f"{name}{i}".encode() * (i + 1), None, "2024-01-01T00:00:00Z"))
                entries.append((f"{i % 7}", json.dumps({"filename": f"{name}.warc.gz", "offset": len(data), "length": len(part)})))
                data += part
            package.writestr(f"archive/{name}.warc.gz", data)
        package.writestr("indexes/index.cdxj", "\n".join(f"com,x)/{k} 2024 {e}" for k, e in (sorted(entries) if sort else entries)))
    rows = archives.read_packages(spark, spark.createDataFrame([(str(path),)], "path string"), span_bytes=1000).collect()
    assert {r["record_id"]: bytes(r["payload"]) for r in rows} == {f"urn:{n}{i}": f"{n}{i}".encode() * (i + 1) for n in "ab" for i in range(20)}
    assert len(rows) == 40
