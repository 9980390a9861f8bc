"""Schema discovery and file schema inference against a brute-force walk of the same documents in Python."""

import json
import os

import pytest

from tributary.plans import topics

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _kind(v):
    if v is None:
        return "void"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint" if INT64[0] <= v <= INT64[1] else ("bigdecimal", len(str(abs(v))))
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _walk(doc, path, out):
    items = doc.items() if isinstance(doc, dict) else [(None, e) for e in doc]
    for k, v in items:
        p = (k if path is None else f"{path}.{k}") if k is not None else f"{path}[]"
        out.append((p, _kind(v)))
        if isinstance(v, (dict, list)):
            _walk(v, p, out)


def _merge(kinds):
    names = {k if isinstance(k, str) else k[0] for k in kinds} - {"void"}
    if not names or "string" in names:
        return "string"
    if names <= {"bigint", "bigdecimal", "double"}:
        if "double" in names:
            return "double"
        if "bigdecimal" in names:
            return f"decimal({max(k[1] for k in kinds if not isinstance(k, str)) },0)"
        return "bigint"
    if len(names) == 1:
        return {"object": "struct", "array": "array", "boolean": "boolean"}[names.pop()]
    return "string"


def _infer(docs):
    seen, lines = {}, {}
    for i, d in enumerate(docs):
        occ = []
        _walk(d, None, occ)
        for p, k in occ:
            seen.setdefault(p, []).append(k)
            lines.setdefault(p, set()).add(i)
    return {p: (_merge(ks), len(lines[p])) for p, ks in seen.items()}


def _objects(texts):
    out = []
    for t in texts:
        if t is None or not t.strip().startswith("{"):
            continue
        try:
            out.append(json.loads(t))
        except ValueError:
            continue
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", ["purchase_files", "customer_files"])
def test_file_schema_inference_matches_python(spark, data_root, name, table):
    folder = os.path.join(data_root, name)
    lines = spark.read.parquet(f"{folder}/{table}.parquet").dropDuplicates(["file_name", "line_no"])
    want = _infer(_objects(r.line for r in lines.collect()))
    got = {r.path: (r.type, r.lines_with_field) for r in topics.file_schema_inference(spark, folder, table).collect()}
    assert got == want


@pytest.mark.parametrize("topic", ["dgTxn", "pgfeed.datagen.customer"])
def test_topic_schema_discovery_matches_python(spark, small_dir, topic):
    recs = (topics._records(spark, small_dir).filter(f"topic = '{topic}'")
            .dropDuplicates(["topic", "partition", "offset"]).filter("value IS NOT NULL").collect())
    latest = {}
    texts = []
    for r in recs:
        if r.key is None:
            texts.append(r.value.decode())
        elif r.key not in latest or r.offset > latest[r.key][0]:
            latest[r.key] = (r.offset, r.value.decode())
    texts += [v for _, v in latest.values()]
    want = {p: t for p, (t, _) in _infer(_objects(texts)).items()}
    got = {r.path: r.type for r in topics.topic_schema_discovery(spark, small_dir, topic).collect()}
    assert got == want
    schema = topics.topic_schema(topics.topic_schema_discovery(spark, small_dir, topic))
    assert set(schema.fieldNames()) == {p for p in want if "." not in p and "[" not in p}
