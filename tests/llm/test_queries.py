"""The jobs over a folder, column by column against plain versions. All texts, addresses, numbers and
keys are made up for the tests; odd rows and repeated ones are among them."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from klaxon.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PIECES = [
    "a.b@c.de", "x@y", "é.f@g-h.example.org", "1.2.3.4", "1.2.3.400", "10.20.30.40.50", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (650) 555-0100", "+12", "+49 30 1234567",
    "password = 'abcdefghijkl'", "API_KEY: short", 'Token":"ABCDEF/123456"', "AKIA" + "Q" * 16, "AKIAQ", "0123456789abcdef", "deadbeef", "ſecret=abcdefghijklmnop", "\n", "\t", "naïve", "𝄞",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(11)
    known = [f"w{i}" for i in range(60)]

    def text(n):
        return " ".join(pick.choice(PIECES) if pick.random() < 0.3 else pick.choice(known) for _ in range(n))

    items = [(f"i{i}", text(n)) for i, n in enumerate((30, 12, 10, 9, 3, 0))] + [(None, text(11)), ("i0", text(14)), ("none", None)]
    rows = [(i, text(pick.choice([0, 1, 5, 60, 200])), pick.choice(["en", None]), pick.choice(["a", "b", "b", "é", None])) for i in range(150)]
    rows += [(200 + i, f"{text(20)} {x.upper()} {text(4)}", "en", "a") for i, (_, x) in enumerate(items) if x]
    rows += [(300, None, None, None), (301, "", "en", "b"), (302, rows[3][1], "en", "b"), (303, "w1 " * 3000, "en", "c"), (303, "w1 " * 3000, "en", "c")]
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(*x, len(x[1] or "")) for x in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, rows, items


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder[0]}/{table}.parquet").where("false").write.parquet(f"{path}/{table}.parquet")
    return path


JOBS = [queries.personal_data, queries.secrets, queries.benchmark_contamination, queries.source_mix, queries.curve_shards, queries.repeated_line_chunks, queries.quality_scores]


@pytest.mark.parametrize("job", JOBS, ids=lambda x: x.__name__)
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).count() == 0


def digits(text):
    return [int(x) for x in text if x in "0123456789"]


def luhn(text):
    return sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(reversed(digits(text)))) % 10 == 0


def base_digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_personal_data(spark, folder):
    path, rows, _ = folder
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(x)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    want = Counter()
    for i, text, *_ in rows:
        spans = [(k, m.start(), m.end()) for k, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text or "") if fits(m[0])]
        want[(i, *[sum(s[0] == k for s in spans) for k in kinds], base_digest(spans))] += 1
    found = queries.personal_data(spark, path).collect()
    assert Counter((x.doc_id, x.n_email, x.n_ip, x.n_card, x.n_phone, x.base_sha256) for x in found) == want
    assert all(len(x.spans.split(",")) >= x.n_email + x.n_ip + x.n_card + x.n_phone for x in found if x.spans)


def test_secrets(spark, folder):
    path, rows, _ = folder
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    kinds = {"assign": (rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    want = Counter()
    for i, text, *_ in rows:
        spans = [(m.start(), n, k, m.end()) for n, (k, (pattern, group, least)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        want[(i, *[sum(s[2] == k for s in spans) for k in kinds], base_digest([(k, a, b) for a, _, k, b in sorted(spans)]))] += 1
    assert Counter((x.doc_id, x.n_assign, x.n_access, x.n_hex, x.base_sha256) for x in queries.secrets(spark, path).collect()) == want


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_benchmark_contamination(spark, folder, monkeypatch, part_bytes):
    monkeypatch.setattr("klaxon.llm.contamination.AUTOMATON_BYTES", part_bytes)
    path, rows, items = folder
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        own = word.findall(lower(text))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    want = Counter()
    for i, text, *_ in rows:
        own, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (part := tuple(own[k : k + size])) in windows:
                    hit |= {*range(k, k + size)}
                    found |= windows[part]
        ids = sorted(found - {None})
        want[(i, len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))] += 1
    found = queries.benchmark_contamination(spark, path).collect()
    assert Counter((x.doc_id, x.n_words, x.n_hit, x.n_items, x.items_sha256, x.contaminated) for x in found) == want


def test_source_mix(spark, folder):
    path, rows, _ = folder
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = {}, sum(sizes.values())
    while open_ := sizes.keys() - target.keys():
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] for s in full} if full else {s: share * weight[s] for s in open_}
        left = sum(sizes.values()) - sum(target.values())
    found = queries.source_mix(spark, path).collect()
    source = {(i, len(WORD.findall(t or ""))): s for i, t, _, s in rows}
    taken = Counter()
    for x in found:
        of = source[(x.doc_id, x.size)]
        assert x.source_size == sizes[of] and x.target == pytest.approx(target[of]) and x.taken <= 3 * x.size
        taken[of] += x.taken
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(found) == sorted(queries.source_mix(spark, path).collect())


def test_curve_shards(spark, folder):
    path, rows, _ = folder
    found = queries.curve_shards(spark, path).collect()
    assert Counter((x.doc_id, x["size"], x.text_crc32) for x in found) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = defaultdict(list)
    for x in found:
        slots[x.shard].append(x.slot)
    assert sorted(slots) == list(range(16)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and {(x.law, x.grown_shard) for x in found} == {("rows", None)}


def test_quality_scores(spark, folder):
    path, rows, _ = folder
    found = queries.quality_scores(spark, path).collect()
    assert Counter((x.doc_id, x.held_out) for x in found) == Counter((i, zlib.crc32(str(i).encode()) % 5 == 0) for i, *_ in rows)
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.3) for x in found)


def test_whitened_components(spark, tmp_path):
    x = np.random.default_rng(1).standard_normal((90, 40)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [float("nan")] * 40), (92, [None] * 40), (93, [1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_components(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.component) for r in found} == {(i, k) for i in range(90) for k in range(1, 33)} and len(found) == 90 * 32
    fixed = np.floor(64 * x.astype(np.float64)).astype(np.int64) + 1_000_000
    deviation = ((90 * fixed - fixed.sum(axis=0)) ** 2).sum(axis=1)
    values = np.linalg.eigvalsh(np.cov(fixed.T, bias=True))[::-1]
    assert all(r.n == 90 and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9 for r in found)
    assert all(r.explained == pytest.approx((values / values.sum())[r.component - 1]) for r in found)
    spark.createDataFrame(rows[90:92], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whitened_components(spark, f"{tmp_path}/none").count() == 0
