from __future__ import annotations

import io
from types import SimpleNamespace

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tests.llm.test_best_two_fit import ids_of
from treeline.llm import token_records


def test_files_give_back_every_document_in_order(spark):
    docs = documents(spark, ODD_TEXTS)
    files = token_records.export(docs)
    rows = sorted(token_records.read_records(files).collect(), key=lambda r: r.start)
    known = [(t if isinstance(t, tuple) else (i, t)) for i, t in enumerate(ODD_TEXTS)]
    assert [r.doc_id for r in rows] == sorted((d for d, _ in known), key=lambda d: -1 if d is None else d)
    by_id = {d: t for d, t in known if d is not None}
    start = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert r.start == start and ids[-1] == 2
        start += len(ids)
        if r.doc_id is not None:
            assert (ids[:-1] == ids_of(by_id[r.doc_id])).all()
    part = files.orderBy("file").first()
    doc_id, ids = token_records.fetch(part.path, part.n_records - 1)
    assert (doc_id, ids.astype("<u4").tobytes()) in [(r.doc_id, r.ids) for r in rows]


def test_damage_is_noticed():
    data = token_records.frame(b"some payload")
    assert token_records.read_frame(io.BytesIO(data)) == b"some payload"
    for at in range(len(data)):
        bad = bytearray(data)
        bad[at] ^= 1
        with pytest.raises(ValueError):
            token_records.read_frame(io.BytesIO(bytes(bad)))
    assert token_records.read_frame(io.BytesIO(b"")) is None


def test_empty_table(spark):
    assert token_records.read_records(token_records.export(documents(spark, ["a"]).limit(0))).count() == 0


def test_stores_go_by_their_python_names(monkeypatch):
    monkeypatch.setattr(token_records.pyarrow.fs, "FileSystem", SimpleNamespace(from_uri=lambda address: address))
    asked = ["s3a://bucket/a", "dbfs:/mnt/a", "file:///a", "/a", "hdfs://host/a"]
    assert [token_records.file_system(a) for a in asked] == ["s3://bucket/a", "/dbfs/mnt/a", "file:///a", "/a", "hdfs://host/a"]
