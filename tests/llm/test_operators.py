"""Every text operator against a plain version of what it computes, on small rows with odd ones among
them. All texts, addresses and keys are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from klaxon.llm import quality
from klaxon.llm.contamination import find_passages
from klaxon.llm.components import components
from klaxon.llm.fingerprints import fingerprint, likeness, overlap, rarity
from klaxon.llm.line_chunks import remove_repeated_chunks
from klaxon.llm.mixing import mix_sources, permuted, source_targets
from klaxon.llm.near_duplicates import near_duplicates, parities, sketch
from klaxon.llm.personal_data import contexts, find_personal_data, known_formats, likely
from klaxon.llm.repeated_passages import remove_repeated_passages, suffix_order
from klaxon.llm.secret_scan import RULES, findings_by_path, scan_unseen
from klaxon.llm.sharding import curve_place, hilbert_shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(901, None), (902, ""), (903, " \n "), (904, "one"), (904, "one"), (None, "no id here at all"), (905, "x" * 5000)]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(pick.randint(2, 9))) for _ in range(n))


def table(spark, rows):
    """Documents with a column more, named as columns that operators add."""
    full = [(i, t, None if i == 901 else "en", None if i == 902 else f"s{(i or 0) % 3}", len(t or "")) for i, t in rows]
    return spark.createDataFrame(full, DOCS).withColumns({"shard": F.lit("x"), "found": F.lit(1), "component": F.lit(2.5)})


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (50, 45), (45, 45)], "a long, b long")
    found = {x.node: x.component for x in components(edges).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 45: 40, 50: 40}


def test_sketch_fills_and_estimates():
    random_ = np.random.default_rng(1)
    common, rest = random_.integers(0, 2**63, 800).astype(np.uint64), random_.integers(0, 2**63, 200).astype(np.uint64)
    one, two, tiny = common, np.concatenate([common, rest]), common[:1]
    out = sketch(np.concatenate([one, two, tiny]), np.array([0, 800, 1800, 1801]), 500)
    assert (out != np.uint64(2**64 - 1)).all()
    assert abs((out[0] == out[1]).mean() - 0.8) < 0.06


@pytest.mark.parametrize("shingle, percent", [(5, 80), (3, 85)])
def test_near_duplicates(spark, shingle, percent):
    base, pick = prose(1, 200).split(), random.Random(5)
    rows = [(i, prose(i, 120)) for i in range(10, 20)] + ODD + [(950, prose(1, 200).upper()), (951, prose(12, 120))]
    for i in range(100, 140):
        words = list(base)
        for _ in range(i % 8):
            words[pick.randrange(200)] = f"w{pick.randrange(10**6)}"
        rows.append((i, " ".join(words)))

    def lowered(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    sets = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append((i, {tuple(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()))
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        one, two = sets[a][1], sets[b][1]
        if one and two and 100 * len(one & two) >= percent * len(one | two):
            group = [group[a] if x == group[b] else x for x in group]
    least = {g: min((sets[k][0] for k in range(len(sets)) if group[k] == g and sets[k][0] is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for (i, s), g in zip(sets, group, strict=True))
    got = near_duplicates(table(spark, rows), shingle, percent).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in got) == want
    assert near_duplicates(table(spark, []), shingle, percent).count() == 0


def test_parities_never_overstate_the_difference():
    draw = np.random.default_rng(3)
    sets = [draw.choice(4000, n, replace=False).astype(np.uint64) for n in (0, 1, 60, 62, 900, 3000)]
    bits = parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, one in zip(sets, bits, strict=True):
        for b, two in zip(sets, bits, strict=True):
            differing = int(np.bitwise_count(one ^ two).sum())
            assert differing <= len(np.setxor1d(a, b)) and (differing > 0 or len(np.setxor1d(a, b)) == 0)


def test_suffix_order():
    for letters, n in product((1, 2, 30), (1, 2, 3, 400)):
        data = np.random.default_rng(n).integers(0, letters, n).astype(np.uint8)
        assert suffix_order(data, n + 1).tolist() == sorted(range(n), key=lambda i: data[i:].tobytes())


@pytest.mark.parametrize("common", ["", "a short passage that nearly every text has somewhere in it, shorter than a window"])
def test_repeated_passages(spark, common):
    shared, width = prose(3, 30), 100
    rows = [(i, prose(i, 40) + (shared if i % 2 else "") + prose(-i - 1, 10)) for i in range(8)] + [(20, prose(2, 40)), (21, prose(7, 99)), (22, prose(7, 99)), *ODD]
    rows += [(i, prose(i, i % 30) + common + prose(-i, 20) + common) for i in range(30, 90)] + [(99, f"{common}\n" * 9)]
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(x[i : i + width] for x in texts for i in range(len(x) - width + 1))
    want = {}
    for x in texts:
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - width + 1):
            gone[i : i + width] |= times[x[i : i + width]] > 1
        if gone.any():
            want[hashlib.md5(x).digest()] = np.frombuffer(x, np.uint8)[~gone].tobytes()
    got = remove_repeated_passages(table(spark, rows), width).collect()
    assert {bytes(x.text_key): bytes(x.kept) for x in got} == want
    assert remove_repeated_passages(table(spark, []), width).count() == 0


def test_quality_learns_held_out_rows(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "$$ ").upper()) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, label int")
    docs = table(spark, rows + ODD)
    scored = docs.select("doc_id", quality.score(docs, quality.train(docs, labels)).alias("score")).collect()
    assert all(0 <= x.score <= 1 for x in scored) and len(scored) == 300 + len(ODD)
    held = [x for x in scored if x.doc_id and 200 <= x.doc_id < 300]
    assert np.mean([(x.score > 0.5) == x.doc_id % 2 for x in held]) > 0.95
    empty = table(spark, [])
    assert empty.select(quality.score(empty, quality.train(empty, labels))).count() == 0


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_passages_of_items(spark, monkeypatch, part_bytes):
    """Also with items that are dealt over several automata."""
    monkeypatch.setattr("klaxon.llm.contamination.AUTOMATON_BYTES", part_bytes)
    item = prose(4, 14).replace("é", "e")
    rows = [(1, f"É {prose(5, 9)}, {item.upper()}! {prose(6, 3)}"), (2, " ".join(item.split()[:9])), (3, "x Two words. y"), *ODD]
    items = spark.createDataFrame([("a", item), ("b", "two WORDS"), ("c", None), (None, "no id here"), ("d", "...")], "item_id string, text string")
    rows_found = find_passages(table(spark, rows), items).collect()
    found = {x.doc_id: x.found for x in rows_found}
    assert (found[1].n_hit, found[1]["items"], len(found[1].spans)) == (14, ["a"], 1)
    assert rows[0][1][found[1].spans[0].start : found[1].spans[0].end] == item.upper()
    assert (found[2].n_hit, found[3].n_hit, found[3]["items"], found[None].n_hit) == (0, 2, ["b"], 3)
    assert found[901].n_words == found[902].n_words == 0 and len(rows_found) == len(rows)


def test_permutation():
    for n in (1, 2, 7, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 9, np.uint64))) == list(range(n))


def test_mix_meets_targets(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["a", "b", None, "c"]), pick.choice([0, 1, 30, 400, 2000])) for i in range(300)]
    docs = spark.createDataFrame(rows, "row long, source string, size long")
    totals = docs.groupBy("source").agg(F.sum("size").alias("total"))
    weight = F.when(F.col("source") == "a", 50).otherwise(1)
    targets = source_targets(totals.withColumn("weight", weight))
    want = {x.source: x for x in targets.collect()}
    assert want["a"].target == 3 * want["a"].total
    assert sum(x.target for x in want.values()) == pytest.approx(sum(x.total for x in want.values()))
    taken = [Counter() for _ in range(2)]
    for out in taken:
        for x in mix_sources(docs, targets, ["row"]).collect():
            out[x.row] += x.end - x.start
    assert taken[0] == taken[1]
    for source, x in want.items():
        assert sum(taken[0][i] for i, s, _ in rows if s == source) == round(x.target)
    assert all(taken[0][i] <= 3 * n for i, _, n in rows)


def test_known_formats():
    text = "a.b@c.de x@y 1.2.3.4 1.2.3.400, 4111 1111 1111 1111, 4111-1111-1111-1112, +1 (650) 555-0100 +12"
    assert [(k, text[a:b]) for k, a, b in known_formats(text)] == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (650) 555-0100")]


def test_context_at_the_edges_of_a_text():
    assert contexts("10.0.0.1", 0, 8) == []
    assert contexts("host 10.0.0.1", 5, 13) == []
    assert contexts("10.0.0.1 is up", 0, 8) == []
    assert contexts("The host 10.0.0.1", 9, 17) == ["the host _"]
    assert contexts("host 10.0.0.1 is", 5, 13) == ["host _ is"]


def test_context_finds_unknown_identifiers(spark):
    rows = [(i, f"Please write to user{i}@mail.example today") for i in range(20)]
    rows += [(50, "é please write to user51 at once"), (51, "about user52 we know nothing"), *ODD]
    found = {x.doc_id: x for x in find_personal_data(table(spark, rows)).collect()}
    assert [(x.kind, rows[20][1][x.start : x.end]) for x in found[50].found] == [("email", "user51")]
    assert not found[51].found and not found[3].found and len(found[3].known) == 1


def test_context_finds_numbers_in_groups(spark):
    """All numbers are made up for this test."""
    rows = [(i, f"You can call us at +1 650 555 {1000 + i} today") for i in range(20)]
    numbers = ["650 555 0100", "(650) 555-0100", "650.555.0101", "65055 50102", "01 23 45 67 89"]
    rows += [(50 + i, f"é please call us at {x} or write") for i, x in enumerate(numbers)] + [(60, "we sold 650 555 0100 of them. 20 were left"), *ODD]
    found = {x.doc_id: x.found for x in find_personal_data(table(spark, rows)).collect()}
    assert [[(x.kind, rows[20 + i][1][x.start : x.end]) for x in found[50 + i]] for i in range(len(numbers))] == [[("phone", x)] for x in numbers]
    text = "host 10.0.0.1 650 555 0100. 20 v1.2 3 (650 555 0199)"
    assert [text[a:b] for a, b in likely(text, [(5, 13)])] == ["650 555 0100", "650 555 0199"]


def test_found_identifiers_lead_to_others(spark):
    """The second wording never stands around a known format, only around names that the first one shows.
    All of them are made up for this test."""
    rows = [(i, f"Please write to user{i}@mail.example today") for i in range(40)]
    rows += [(50 + i, f"Please write to user{50 + i} today") for i in range(8)] + [(60 + i, f"our colleague named user{50 + i} will help") for i in range(8)]
    rows += [(70, "our colleague named user70 will help"), (71, "about user71 we know nothing"), *ODD]
    found = {x.doc_id: [y.kind for y in x.found] for x in find_personal_data(table(spark, rows)).collect()}
    assert found[50] == found[60] == found[70] == ["email"] and not found[71]


def test_secrets_are_read_once(spark):
    key = "AKIA" + "Z" * 16
    rows = [(1, f'é password = "{"p" * 12}" {key}'), (2, f'é password = "{"p" * 12}" {key}'), (3, "token: short"), (4, "deadbeef" * 4), *ODD]
    history = table(spark, rows)
    ledger = scan_unseen(history).cache()
    found = {x.doc_id: [(y.rule, y.start, y.end) for y in x.findings] for x in findings_by_path(history, ledger, "doc_id").collect()}
    assert found[1] == found[2] == [("assign", 2, 26), ("access", 28, 48)]
    assert found[4] == [("hex", 0, 32)] and not found[3] and not found[901]
    assert scan_unseen(history, ledger).count() == 0
    newer = [RULES[0]._replace(version=2), *RULES[1:]]
    again = scan_unseen(history, ledger, newer).collect()
    assert len(again) == ledger.count() and {tuple(x.rules) for x in again} == {("assign:2",)}
    stricter = [RULES[0]._replace(version=2, least=40), *RULES[1:]]
    both = ledger.unionByName(scan_unseen(history, ledger, stricter))
    left = {x.doc_id: [y.rule for y in x.findings] for x in findings_by_path(history, both, "doc_id", stricter).collect()}
    assert left[1] == left[2] == ["access"] and left[4] == ["hex"]
    assert scan_unseen(table(spark, [])).count() == findings_by_path(table(spark, []), ledger, "doc_id").count() == 0


def test_curve_steps_to_neighbours():
    for size, bits in ((2, 4), (3, 2)):
        path = sorted(product(range(1 << bits), repeat=size), key=lambda x: curve_place(x, bits))
        assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for x, y in zip(path, path[1:]))


def test_shards(spark):
    docs = table(spark, [(i, "t" * (i % 50)) for i in range(203)] + ODD)
    rows = hilbert_shards(docs, ["source", "lang", "n_chars"], 8, ["doc_id"]).collect()
    slots = {k: sorted(x.slot for x in rows if x.shard == k) for k in range(8)}
    assert sum(map(len, slots.values())) == 210 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(x == list(range(len(x))) for x in slots.values())
    assert hilbert_shards(table(spark, []), ["source", "lang", "n_chars"], 8, ["doc_id"]).count() == 0


def test_line_chunks(spark):
    block = "\n".join(prose(i, 6) for i in range(40))
    rows = [(1, f"{prose(50, 5)}\n{block}"), (2, f"{prose(51, 5)}\n{prose(52, 5)}\n{block}\n{prose(53, 4)}"), (3, block), (4, block), (5, "a\nb"), *ODD]
    cut = {x.doc_id: x for x in remove_repeated_chunks(table(spark, rows)).collect()}
    assert set(cut) == {2, 3, 4} and min(x.n_removed for x in cut.values()) > 20
    assert prose(51, 5) in cut[2].kept and prose(53, 4) in cut[2].kept
    assert remove_repeated_chunks(table(spark, [])).count() == 0


def test_short_blocks_of_lines(spark):
    """Blocks of 2 to 8 lines, each between lines of its own in three documents."""
    blocks = {n: "\n".join(prose(100 * n + i, 5) for i in range(n)) for n in range(2, 9)}
    around = {(n, k): (prose(1000 + 10 * n + k, 4), prose(2000 + 10 * n + k, 4)) for n in blocks for k in range(3)}
    rows = [(10 * n + k, f"{a}\n{blocks[n]}\n{b}") for (n, k), (a, b) in around.items()]
    rows += [(200, "one\ntwo\none\ntwo\none"), (201, "so\nso\nso"), (202, f"x\n{prose(1020, 4)}\ny"), (203, "p\n\n\n\n\nq\nr"), (204, "p\n\n\n\n\nq\ns")]
    cut = {x.doc_id: (x.n_removed, x.kept) for x in remove_repeated_chunks(table(spark, rows)).collect()}
    want = {10 * n + k: (n, "\n".join(x)) for (n, k), x in around.items() if k}
    assert cut == want | {200: (3, "one\ntwo"), 204: (6, "s")}


def test_fingerprints(spark):
    whole = prose(1, 300)
    rows = [(1, whole), (2, whole), (3, whole[:1000] + prose(2, 150)), (4, prose(3, 300)), *ODD]
    docs = table(spark, rows)
    prints = docs.select("doc_id", fingerprint(docs, rarity(docs)).alias("print")).collect()
    by = {x.doc_id: x.print for x in prints}
    assert by[1] == by[2] and by[901] == by[902] == "" and len(prints) == len(rows)
    assert overlap(by[1], by[2]) == 1 and overlap(by[1], by[3]) > 0.3 > 0.1 > overlap(by[1], by[4])
    pair = spark.createDataFrame([(by[1], by[902]), (by[902], by[902])], "a string, b string")
    assert [x[0] for x in pair.select(likeness("a", "b")).collect()] == [0, 1]
