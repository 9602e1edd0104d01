"""Fixed formats of secrets and personal data against plain regular expressions, and inputs out of the ordinary.

All credentials, addresses and numbers are drawn at random or made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import corpus_pipeline

from gyrescope.llm import mixing, personal, secrets, stable

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


SECRETS = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (EMAIL, lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits(m[0])) <= 15),
}


def matches(formats, text):
    return sorted((kind, m.start(), m.end()) for kind, (pattern, valid) in formats.items() for m in pattern.finditer(text or "") if valid(m))


def check(spark, find, formats, parts, seed):
    draw = random.Random(seed)
    rows = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(3_000)] + [None]
    found = {r["doc_id"]: r["spans"] for r in find(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    want = {k: matches(formats, text) for k, text in enumerate(rows)}
    assert sum(map(bool, want.values())) > 200
    assert {k: sorted((s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in formats) for k, spans in found.items()} == want


def test_secret_formats(spark):
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", ":", "=", " ", "  ", '"', "'", "AKIA", "ABCDEFGH1234", "abcdefab", "0123456789abcdef", "é", "x", "ſ", "-", "\n"]
    check(spark, secrets.with_secrets, SECRETS, parts, 1)


def test_personal_formats(spark):
    parts = ["a.b", "@", ".", "example", "org", "10", "255", "256", ".1.2", "4111 1111 1111 1111", "4111-1111", "7", "0", " ", "-", "+", "+1 (555) 010", "(", ")", "é", "\n", "%"]
    check(spark, personal.find_personal_data, PERSONAL, parts, 2)


def test_secrets_in_long_strings_and_behind_placeholders(spark):
    draw = random.Random(3)
    letters = string.ascii_letters + string.digits
    key, long = "".join(draw.choices(letters, k=40)), "".join(draw.choices(letters, k=100_000))
    rows = [f"see docs/example/{key} end", f"{key}EXAMPLE", long]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "random"] for r in secrets.with_secrets(table).collect()}
    start = rows[0].index(key)
    assert len(found[0]) == 1 and found[0][0][0] <= start and found[0][0][1] == start + 40
    assert found[1] == [] and found[2] == [(0, 100_000)]


def test_labels_with_equal_python_hashes_stay_apart(spark):
    rows = [(1, -1, [1.0, 2.0]), (2, -2, [1.0, 2.0]), (3, -1, [1.0, 2.01])]
    found = stable.near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {1: (1, 1), 2: (0, 2), 3: (1, 1)}


def test_a_tiny_source_is_copied_in_parts(spark):
    rows = [(0, "a", "tiny", 7)] + [(k, "x" * 10_000, "large", 7) for k in range(1, 41)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mixing.mix_sources(docs, copy="number")
    assert mixed.columns == [*docs.columns, "number"] and mixed.where("copy <> 7").count() == 0
    tiny = mixed.where("source = 'tiny'")
    assert abs(tiny.count() - 200_000) < 3_000
    assert tiny.select("number").distinct().count() == tiny.count()
    assert mixing.mix_sources(docs).columns == docs.columns


def test_pipeline_end_to_end(spark, tmp_path):
    draw = random.Random(4)
    words = "the sea carries small plastic parts far from land and nobody sees where most of them sink".split()
    prose = [" ".join(draw.choices(words, k=60)) for _ in range(120)]
    secret = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts = [*prose, prose[0], f"{prose[1]} key {secret}", None, "#### @@@@ " * 60]
    docs = [(k, t, "en", "a" if k % 2 else "b", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    rows = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = rows.columns
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, str(tmp_path))
        rows = corpus_pipeline.stored(rows, name)
        kept[name] = {r["doc_id"]: r for r in rows.collect()}
        assert name == "tokens" or rows.columns == columns
    assert 123 not in kept["quality"] and len(kept["quality"]) >= 118
    assert len({0, 120} & set(kept["near-duplicates"])) == 1
    assert all(secret not in (r["text"] or "") for r in kept["secrets"].values())
    assert set(kept["mixing"]) <= set(kept["secrets"]) and set(kept["tokens"]) == set(kept["mixing"])
    assert all(r["round_trip"] for r in kept["tokens"].values())
