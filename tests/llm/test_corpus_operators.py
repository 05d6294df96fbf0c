"""Corpus operators against plain brute-force versions, on small rows with odd cases.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import random
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import archives, decontaminate, mixing, near_duplicates, passages, personal_data, quality_rules, sharding, weak_labels
from martkit.llm.burrows_wheeler import repeated_intervals
from martkit.llm.substring_dedup import remove_repeated_words
from martkit.llm.suffix_automaton import SuffixAutomaton
from martkit.llm.suffix_dedup import remove_repeated_bytes
from martkit.llm.text import text_of

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "té", "ru", "sa", "vo") for b in ("n", "ra", "lis", "mé", "tok")]
SCHEMA = "doc_id long, text string, source string, kept string, n_words string, digest string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Nulls, empty and very long texts, copies, near copies, shared passages, a repeated row, columns with clashing names."""
    shared = prose(1, 60)
    texts = [None, "", "   \n", "one two", "one two", prose(2, 9000), "De " * 300, "x\x00y " * 80]
    texts += [prose(3, 120)] * 12
    texts += [prose(3, 120).replace("kan", w, 1) for w in WORDS[:6]]
    texts += [f"{prose(10 + i, 40)}\n{shared} {prose(50 + i, 30)}" for i in range(5)]
    texts += [prose(100 + i, 20 + 9 * i) for i in range(20)]
    out = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "k", "n", "d") for i, t in enumerate(texts)]
    return [*out, (None, prose(3, 120), None, None, None, None), out[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def distinct(spark, rows):
    """The same without null and repeated ids, for comparison by id."""
    return {r[0]: r[1] for r in rows if r[0] is not None}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("common", [0, 4096])
def test_repeated_words_are_removed_everywhere(docs, rows, distinct, common):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_words(docs, common=common).collect()}
    texts = list({(r[0], r[1]) for r in rows})
    count = Counter(tuple(w[i : i + 35]) for _, t in texts if (w := words_of(t)) for i in range(len(w) - 34))
    for i, text in distinct.items():
        w = words_of(text)
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)), i


@pytest.mark.parametrize("common", [0, 4096])
def test_repeated_bytes_stay_where_they_occur_first(docs, rows, common):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, common=common).collect()}
    seen = set()
    for i, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone[j : j + 100] = b"\x01" * 100
            seen.add(data[j : j + 100])
        want = len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))), bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert found[i] == want, i


def test_merged_transforms_find_equal_strings():
    draw = random.Random(5)
    import pyarrow as pa

    for _ in range(60):
        length = draw.choice([4, 5, 8])
        strings = [bytes(draw.choice(b"ab\x00c") for _ in range(draw.randint(length, 30))) for _ in range(draw.randint(1, 12))]
        block, starts = repeated_intervals(text_of(pa.array(strings, pa.binary())), length, shard_bytes=draw.choice([20, 1000]))
        pairs = {(s[j : j + length], int(block[at + j])) for s, at in zip(strings, starts, strict=True) for j in range(len(s) - length + 1)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_merging_depends_on_every_shards_transform():
    import pyarrow as pa

    from martkit.llm import burrows_wheeler as bw

    length = 38
    text = prose(4, 60).encode()
    strings = bw.collect(text_of(pa.array([text[:50], text[50:110], text[120:180], text[:50]], pa.binary())), length)
    cut, ends = int(strings.starts[2]), 2 * strings.step
    orders = [bw.sort_shard(strings, np.arange(0, cut), strings.ends[:ends]), bw.sort_shard(strings, np.arange(cut, len(strings.before)), strings.ends[ends:])]

    def blocks(transforms: list[np.ndarray]) -> np.ndarray:
        place, block = bw.merge(transforms, [ends, ends], length // strings.step)
        of = np.empty(len(place), np.int32)
        of[np.concatenate(orders)] = block[place]
        return of

    right = [strings.before[o] for o in orders]
    assert blocks(right)[strings.starts[0]] == blocks(right)[strings.starts[3]] != blocks(right)[strings.starts[1]]
    assert (blocks([right[0], right[1][::-1]]) != blocks(right)).any()


def test_surroundings_of_a_common_notice_are_spread(spark):
    """One notice in otherwise different texts: no anchor may gather more than a few different segments."""
    notice = prose(1, 60)
    texts = [f"{prose(100 + i, 50)} {notice} {prose(5000 + i, 50)}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "xxhash64(text) AS digest", "text")

    def largest(common: int) -> int:
        windows = passages.Windows(passages.word_units, 35, 12, 2, common)
        segments = passages._cut(docs.join(passages._repeated_anchors(docs, windows), "digest"), windows)
        return segments.groupBy("anchor").agg(F.count_distinct("content").alias("n")).agg(F.max("n")).first()[0]

    assert largest(4096) > 300
    assert largest(100) <= len(WORDS) ** 2 / 10


def test_automaton_gives_longest_matches():
    draw = random.Random(6)
    for _ in range(60):
        known = [[draw.randint(0, 2) for _ in range(draw.randint(0, 15))] for _ in range(4)]
        text = [draw.randint(0, 3) for _ in range(20)]
        inside = {tuple(k[a:b]) for k in known for a in range(len(k)) for b in range(a + 1, len(k) + 1)}
        want = [max((n for n in range(min(6, i + 1) + 1) if n == 0 or tuple(text[i + 1 - n : i + 1]) in inside)) for i in range(20)]
        assert [size for _, size in SuffixAutomaton(known).matches(text, 6)] == want


def test_near_duplicates_match_all_pairs(docs, rows, distinct):
    def shingles(text: str | None) -> frozenset:
        w = (text or "").encode().lower().split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = {i: shingles(t) for i, t in distinct.items()}
    root = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    kept = near_duplicates.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if root[i] == i)


def test_sketches_never_differ_more_than_the_sets():
    import pyarrow as pa

    texts = [prose(7, 300), prose(7, 280), prose(8, 300), "one two", "", prose(7, 150) + " " + prose(9, 150)]
    first, value = near_duplicates.shingles(text_of(pa.array(texts)))
    sketch = near_duplicates.sketches(first, value)
    sets = [set(value[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.bitwise_count(sketch[i] ^ sketch[j]).sum() <= len(a ^ b)


def test_large_groups_of_near_copies_are_connected(spark):
    base = prose(70, 120).split()
    texts = [" ".join(base[:i % 110] + [f"changed{i}"] + base[i % 110 + 1 :]) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs)
    assert {r.component_id for r in found.select("component_id").distinct().collect()} == {0}


def test_near_copies_meet_under_one_long_notice(spark):
    notice = prose(7, 164)
    texts = [f"{notice} {prose(1000 + i, 40)}" for i in range(3000)]
    # Another end leaves just over 0.75 of the union shared; pages without a copy share less than 0.7.
    texts += [f"{t.rsplit(' ', 27)[0]} {prose(9000 + i, 27)}" for i, t in enumerate(texts[:1000])]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 3000 for i in range(4000)}


def test_benchmark_passages(spark, docs, rows):
    # Only A-Z have their case ignored.
    passage = re.sub("[a-z]+", lambda m: m[0].upper(), " ".join(words_of(prose(2, 9000))[4000:4030]))
    items = [(1, passage), (2, "One, two!"), (3, None), (4, ""), (None, prose(104, 56))]
    found = decontaminate.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and by_id[0].n_words == 0
    assert by_id[5]["items"] == ["1"] and by_id[5].n_hit == 30
    assert by_id[3]["items"] == ["2"] and [tuple(s) for s in by_id[3].spans] == [(0, 7)]
    empty = decontaminate.find_benchmark_text(docs, spark.createDataFrame([], "item_id long, text string"))
    assert empty.where("n_hit > 0").isEmpty()
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and clean.where("n_words = 'n'").count() > 0


def test_benchmark_words_match_every_window_compared():
    draw = random.Random(8)
    for _ in range(300):
        items = [(str(i), " ".join(draw.choice("abc") for _ in range(draw.randint(0, 9)))) for i in range(4)]
        words = [draw.choice("abc") for _ in range(draw.randint(0, 25))]
        gone, names = set(), set()
        for name, text in items:
            item = text.split()
            n = min(4, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            places = [j for j in range(len(words) - n + 1) if tuple(words[j : j + n]) in windows]
            gone |= {k for j in places for k in range(j, j + n)}
            names |= {name} if places else set()
        ranges, found = decontaminate.Matcher([(i, t.encode()) for i, t in items], 4).find([w.encode() for w in words])
        assert ({k for a, b in ranges for k in range(a, b)}, found) == (gone, names)


def test_personal_data(docs, rows):
    text = "write to jo.b@mail.example.org, +1 (437) 555-0689 or 10.0.0.255; card 4111 1111 1111 1111. token = \"ab12cd34ef\" 1.2.3.999 x@y"
    spans = personal_data.find_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "jo.b@mail.example.org"), ("phone", "+1 (437) 555-0689"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("account", "ab12cd34ef"),
    ]
    assert "<EMAIL>" in personal_data.redact(text, spans) and "4111" not in personal_data.redact(text, spans)
    found = personal_data.find_personal_data(docs)
    assert found.count() == len(rows) and found.where("size(personal_data) > 0").isEmpty()


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("IBAN: ", "DE89 3704 0044 0532 0130 00", " is ours"),
        ("iban ", "GB29 NWBK 6016 1331 9268 19", ", thanks"),
        ("account number ", "1234 5678 9012", " from May"),
        ("ssn ", "123-45-6789", "."),
        ("passport no ", "12 345 678", " 9th page"),
        ("token = ", "a1b2" * 60, " END"),
        ("account ", "12345678-12AB-cd34", " on"),
    ],
)
def test_account_values_are_found_whole(before, value, after):
    """The numbers and the token are made up or printed examples."""
    spans = [s for s in personal_data.find_spans(before + value + after) if s[0] == "account"]
    assert spans == [("account", len(before), len(before + value))]


def test_line_rules(docs, rows):
    kept = {r.doc_id: r.kept for r in quality_rules.judge_lines(docs).collect()}
    assert not any(kept[i] for i in (0, 1, 2, 3, 6)) and all(kept[i] for i in (5, 8, 20, 30))
    clean = quality_rules.keep_clean(docs)
    assert clean.columns == docs.columns and clean.where("kept = 'k'").count() > 0


def test_capitals_are_weighed_against_letters_of_all_scripts(spark):
    calm = ["Компания IBM открыла новый центр", "Η εταιρεία IBM άνοιξε νέο κέντρο", "회사는 서울에서 새로운 연구소를 IBM 함께 열었다", "افتتحت شركة IBM مركزا جديدا في المدينة"]
    loud = ["КУПИТЕ НОВЫЙ ДОМ СЕЙЧАС", "ΑΓΟΡΑΣΤΕ ΤΩΡΑ ΝΕΟ ΣΠΙΤΙ", "BUY A NEW HOUSE now"]
    lines = spark.createDataFrame(list(enumerate(calm + loud)), "doc_id long, text string")
    failed = {r.doc_id: r.n_failed_lines for r in quality_rules.judge_lines(lines).collect()}
    assert failed == {i: int(i >= len(calm)) for i in range(len(calm + loud))}


def test_mixture_meets_targets(spark, docs, rows):
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect()
    total = sum(len(words_of(r[1])) for r in rows)
    assert sum(r.rows for r in mixed) == len(rows)
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"] * r.rows
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= max(r["size"] * r.rows for r in mixed if r.source == s) for s in target)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect()))
    assert mixing.take_mixture(docs).count() == sum(r.copies * r.rows for r in mixed)


def test_shards_are_even_and_stable(docs, rows):
    names = tuple(f"s{i}" for i in range(10))
    before, after = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.2 * 5003
    assert sharding.place(docs).count() == len(rows)


def test_archives_round_trip(spark, scratch):
    html = "<p>é</p>" * 30
    pages = [(1, "http://a.example/x y", html), (2, "http://b.example", html), (3, None, None), (4, "u", "short"), (5, "u", "short"), (None, "n", html)]
    manifest = archives.write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/packages", package_bytes=200)
    got = {r.id: r for r in archives.read_packages(manifest).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("response", None), "2": ("revisit", "1"), "3": ("response", None), "4": ("response", None), "5": ("response", None), None: ("revisit", "1"),
    }
    assert bytes(got["1"].payload).decode() == html and got["2"].payload_bytes == len(html.encode()) and got["1"].url == "http://a.example/x y"


def test_packages_with_several_archives(spark, scratch):
    def record(i: int) -> bytes:
        payload = f"page {i}".encode()
        digest = hashlib.sha256(payload).hexdigest()
        return archives.encode({"id": str(i), "url": "u", "payload": payload, "digest": digest, "bytes": len(payload), "refers_to": None})

    def package(name: str, parts: dict[str, list[int]], indexed: list[str]) -> str:
        with zipfile.ZipFile(f"{scratch}/{name}", "w", zipfile.ZIP_STORED) as out:
            for part, ids in parts.items():
                out.writestr(f"archive/{part}", b"".join(map(record, ids)))
            for part in indexed:
                sizes = [len(record(i)) for i in parts[part]]
                places = [{"filename": part, "offset": sum(sizes[:i]), "length": n} for i, n in enumerate(sizes)]
                out.writestr(f"indexes/{part}.jsonl", "\n".join(map(json.dumps, reversed(places))))
        return f"{scratch}/{name}"

    parts = {"a.warc.gz": [1, 2, 3], "b.warc.gz": [4], "none.warc.gz": []}
    whole = spark.createDataFrame([(package("whole.wacz", parts, list(parts)),)], "package string")
    assert sorted((r.id, bytes(r.payload)) for r in archives.read_packages(whole).collect()) == [(str(i), b"page %d" % i) for i in range(1, 5)]
    partial = spark.createDataFrame([(package("partial.wacz", parts, ["a.warc.gz"]),)], "package string")
    with pytest.raises(Exception, match=r"b\.warc\.gz"):
        archives.read_packages(partial).collect()


def test_stages_keep_columns_of_any_name(docs, rows):
    """``slot``, ``row`` and ``_digest`` are names that the stages could use themselves."""
    named = docs.selectExpr("doc_id", "text", "source", "doc_id AS slot", "source AS row", "doc_id AS _digest", "doc_id AS rows")
    for stage in (near_duplicates.keep_one_each, mixing.take_mixture, sharding.assign_shards):
        got = stage(named)
        assert [c for c in got.columns if c != "shard"] == named.columns
        assert all(r.slot == r.doc_id == r._digest == r["rows"] and r.row == r.source for r in got.collect())
    assert sharding.assign_shards(named).count() == len(rows)


def test_votes_reveal_labeller_accuracy():
    draw = np.random.default_rng(1)
    truth, right = draw.random(20_000) < 0.6, np.array([0.9, 0.8, 0.7, 0.55])
    votes = np.where((draw.random((20_000, 4)) < right) == truth[:, None], 1, -1)
    patterns, same, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    p, accuracy = weak_labels.posteriors(patterns, counts.astype(float))
    assert np.abs(accuracy - right).max() < 0.05
    assert ((p[same.ravel()] > 0.5) == truth).mean() > 0.88


def test_scorer_on_held_out_labels(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    weights = weak_labels.fit_scorer(docs, labels.where("doc_id % 3 > 0"))
    rated = weak_labels.score(docs, weights, carry=["doc_id"]).withColumnRenamed("quality", "p").join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([(r.p > 0.5) == (r.quality == 1) for r in rated]) > 0.85


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert remove_repeated_words(none).isEmpty() and remove_repeated_bytes(none).isEmpty()
    assert near_duplicates.find_near_duplicates(none).isEmpty()
    assert mixing.take_mixture(none).isEmpty() and quality_rules.keep_clean(none).isEmpty() and sharding.place(none).isEmpty()
