"""Each corpus operator against a plain version of its rules, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.llm import (
    components,
    decontaminate,
    jaccard,
    neighbours,
    personal_data,
    quality,
    secret_scan,
    sharding,
    tokens,
    url_rules,
    warc,
)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
DOCS = "doc_id long, text string, node string, label string, key long"


def documents(spark, texts):
    """Documents with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, "n", "l", 1) for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    rnd = random.Random(seed)
    return [rnd.choice(["the", "of", "and", "cargo", "harbour", "ship", "late", "crane", "Rotterdam", "left", "with", "to"])
            + str(rnd.randint(0, 99)) * (rnd.random() < 0.5) for _ in range(n)]


# ------------------------------------------------------------------ archives

def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ x", b"same"), (2, None, b"same"), (3, "u", None), (4, "u", b""), (5, "u", b"x" * 300_000), (5, "u", b"y")]
    records = spark.createDataFrame(rows, "record_id long, uri string, payload binary")
    warc.write_archives(warc.mark_revisits(records), f"{tmp_path}/w", "2026-01-01T00:00:00Z")
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload), r.error)
                 for r in warc.read_archives(spark, f"{tmp_path}/w").collect())
    assert got == [(1, "revisit", 2, 4, None, None), (2, "response", None, 4, b"same", None), (3, "revisit", 4, 0, None, None),
                   (4, "response", None, 0, b"", None), (5, "response", None, 1, b"y", None),
                   (5, "response", None, 300_000, b"x" * 300_000, None)]


def test_large_partitions_are_cut_into_archives(spark, tmp_path):
    rnd = random.Random(9)
    rows = [(i, "u", rnd.randbytes(rnd.choice([0, 10, 40_000])), None) for i in range(40)] + [(40, "u", b"x" * 500_000, None), (41, "u", b"", None)]
    records = spark.createDataFrame(rows, "record_id long, uri string, payload binary, refers_to long").coalesce(1)
    warc.write_archives(records, f"{tmp_path}/w", "2026-01-01T00:00:00Z", archive_bytes=200_000)
    archives = list((tmp_path / "w").glob("part-*"))
    # 131,072 empty frames of 8 bytes fill up each archive but the last.
    assert len(archives) > 2 and max(f.stat().st_size for f in archives) < 300_000 + 8 * warc.ARCHIVE_LINES
    got = warc.read_archives(spark, f"{tmp_path}/w").collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == [(i, p) for i, _, p, _ in rows]


def test_damaged_records_are_reported():
    good = warc.record_bytes(7, "u", "2026-01-01T00:00:00Z", b"hello", None)
    assert warc.parse_record(good)["payload"] == b"hello"
    for bad in (good[:-6], good.replace(b"hello", b"jello"), good.replace(b"WARC-Date", b"X-Date"), b"", b"WARC/1.1\r\n\r\n"):
        assert warc.parse_record(bad)["error"]
    archive = b"".join(warc._frames(iter([good] * 50)))
    assert len(list(warc.archive_records(archive))) == 50
    with pytest.raises(ValueError):
        list(warc.archive_records(archive[:-3]))


# ------------------------------------------------------------------ tokens

@pytest.mark.skipif(not os.path.exists(RANKS), reason="no rank file")
def test_tokens_equal_the_librarys_and_decode(spark):
    texts = [None, "", " ", "don't  stop\n\n now", "é" * 70_000, ("word " * 30_000) + " " * 5000 + "end", "\u2003 x" * 30_000]
    rows = tokens.encode(documents(spark, texts), RANKS, decoded="decoded").collect()
    assert [f for f in rows[0].asDict()] == ["doc_id", "text", "node", "label", "key", "ids", "decoded"]
    whole = tokens._encoding(RANKS, tokens.SPLIT)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    packed = spark.createDataFrame([(1, bytes(rows[3].ids)), (2, None)], "i int, ids binary")
    assert [bytes(r.decoded) for r in tokens.decode(packed, RANKS).orderBy("i").collect()] == [texts[3].encode(), b""]


# ------------------------------------------------------------------ URL rules

def test_url_rules_match_brute_force(spark):
    rules = [("com", "", "block"), ("a.com", "/x", "allow"), ("b.a.com", "/", "block"), ("org", "/fr/", "block"), (None, "/", "block"),
             ("a.com", "/x/y", "block"), ("net", "/", None)]
    rnd = random.Random(5)
    urls = [None, "no scheme", "http://", "HTTP://B.A.com/x/y?q", "http://a-b.com/x", "x://com", "http://xcom/", "http://a.com./x"]
    urls += [f"http://{'.'.join(rnd.choices(['a', 'b', 'c'], k=rnd.randint(0, 3)) + [rnd.choice(['com', 'org', 'net'])])}"
             f"{rnd.choice(['', '/', '/x', '/x/y', '/fr/', '?x', '#/'])}" for _ in range(300)]

    def judged(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h) + len(p), len(h), h, p, v) for h, p, v in rules
                if h and v and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=None)
        return (host, path, best[2] + best[3], best[4]) if best else (host, path, None, "allow")

    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judged(u) for i, u in enumerate(urls)}
    assert len(got) == len(urls)


# ------------------------------------------------------------------ shards

def test_shards_are_even_and_gapless(spark, tmp_path):
    rnd = random.Random(3)
    texts = [None if i % 50 == 0 else "ü" * min(3000, int(rnd.paretovariate(1.2) * 20)) for i in range(3000)]
    records = sharding.sized(documents(spark, texts))
    sharding.start_map(records, f"{tmp_path}/map", 4)
    sharding.write_shards(records, sharding.read_map(spark, f"{tmp_path}/map"), f"{tmp_path}/out")
    rows = sharding.read_shards(spark, f"{tmp_path}/out").collect()
    assert sorted((r.doc_id, r.text, r.size) for r in rows if r.text) == sorted(
        (i, t, len(t.encode()) + 1) for i, t in enumerate(texts) if t)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 0.02 * max(sizes) + 1
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_records_without_a_key_are_numbered_in_pieces(spark, tmp_path):
    # Without pieces, all of them would be sorted by one task.
    rows = [(None, "x" * (i % 700)) for i in range(3000)] + [(i, "y") for i in range(50)] * 2
    records = sharding.sized(spark.createDataFrame(rows, "doc_id long, text string"))
    sharding.start_map(records, f"{tmp_path}/map", 3)
    sharding.write_shards(records, sharding.read_map(spark, f"{tmp_path}/map"), f"{tmp_path}/out")
    got = sharding.read_shards(spark, f"{tmp_path}/out").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in got) == sorted((k is None, k or 0, t) for k, t in rows)
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_rebalancing_edits_the_map_and_moves_little(spark, tmp_path):
    records = sharding.sized(documents(spark, ["x" * (i % 90) for i in range(2000)]))
    sharding.start_map(records, f"{tmp_path}/map", 4)
    sharding.edit_map(records, f"{tmp_path}/map", 5)
    before, after = ({r.virtual_slot: r.shard for r in sharding.read_map(spark, f"{tmp_path}/map", v).collect()} for v in (1, None))
    moved = [s for s in after if after[s] != before[s]]
    assert {after[s] for s in moved} == {4} and len(moved) / len(after) < 0.25
    loads = [sum(r.bytes for r in sharding.slot_sizes(records).collect() if after[r.virtual_slot] == s) for s in range(5)]
    assert max(loads) - min(loads) <= 0.02 * max(loads)


# ------------------------------------------------------------------ near duplicates

def groups(texts, size, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2048), (5, 80, 8)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rnd = random.Random(size)
    texts = [None, "", " \n ", "one", "ONE", "one two", "a b c", "a b c"]
    for base in range(12):
        words = prose(base, rnd.randint(5, 400))
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randint(0, 1 + len(words) // 40)):
                copy[rnd.randrange(len(copy))] = f"new{rnd.random()}"
            texts.append(" ".join(copy))
    got = jaccard.near_duplicates(documents(spark, texts), size, percent).collect()
    assert {tuple(r) for r in got} == groups(texts, size, percent) and len(got) == len(texts)


def test_near_duplicates_of_nothing(spark):
    assert jaccard.near_duplicates(documents(spark, ["x"]).limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


# ------------------------------------------------------------------ decontamination

def test_changed_questions_are_found(spark):
    item = "A train leaves Boston at 9 and drives 60 miles to reach Salem before Anna eats her 9 apples there."
    changed = item.replace("Boston", "Lyon").replace("9", "4").replace("60 miles", "75 km").replace("Anna", "Paul")
    mixed = item.replace("her 9", "her 5")  # one value of the item stands for two
    texts = [f"Well, first some talk. {item} And more.", f"Before that. {changed} After.", f"Now then. {mixed} So.", None, "",
             "The harbour was quiet and the cranes stood still for many hours that day.", item.lower(), f"Some talk. {item.upper()}"]
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(documents(spark, texts), items, 0.3).collect()}
    assert got[0, 1] is False and got[1, 1] is True and (2, 1) not in got and not {3, 4, 5} & {d for d, _ in got}
    assert got[6, 1] is False and got[7, 1] is False
    kept = decontaminate.without_leaks(documents(spark, texts), items, share=0.3)
    assert {3, 4, 5} <= {r.doc_id for r in kept.collect()}


def leaks(spark, items, texts):
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(documents(spark, texts), rows).collect()}


def test_items_of_numbers_and_unspaced_scripts_are_found(spark):
    items = ["Simplify: 12 + 7 - 3 + 8 - 2 + 41 = ?", "Order these: 0.7, 0.07, 1.7, 7.1, 0.77, 7.7", "小明有十二个苹果，他吃了三个，还剩几个？"]
    texts = [f"Some talk. {x} And more." for x in items[:2]] + [f"我们先谈谈。{items[2]}然后继续。", "Simplify: 13 + 6 - 4 + 9 - 1 + 40 = ?"]
    assert leaks(spark, items, texts) == {(0, 0): False, (1, 1): False, (2, 2): False}


def test_short_questions_are_found_after_a_heading(spark):
    texts = ["Talk. What is the capital of Peru?", "Question 5 What is the capital of Peru?", "About Capitals\nWhat is the capital of Chile?",
             "Question 5 Where is the capital of Peru?"]
    assert leaks(spark, ["What is the capital of Peru?"], texts) == {(0, 0): False, (1, 0): False, (2, 0): True}


def test_new_values_may_have_another_length(spark):
    item = "A train leaves Boston at 9 and drives 60 miles to reach Salem before Anna eats her 9 apples there."
    longer = item.replace("Boston", "New York").replace("Salem", "San Jose").replace("Anna", "Mary Ann")
    texts = [longer, longer.replace("9", "twenty five").replace("60 miles", "75km"), longer.replace("her 9", "her 5")]
    assert leaks(spark, [item, "Who was Barack Obama?"], [*texts, "Who was Ada King Lovelace?", "who was Ada"]) == {
        (0, 0): True, (1, 0): True, (3, 1): True}


# ------------------------------------------------------------------ quality

def test_quality_on_held_out_documents(spark):
    rnd = random.Random(1)
    good = [" ".join(prose(i, 80)) for i in range(150)]
    bad = [" ".join(w + rnd.choice(["%%%", "$$$", "###"]) for w in prose(i, 80)) for i in range(30)]
    bad += [" ".join(w for w in prose(i, 6) for _ in range(15)) for i in range(30)]
    train, test = good[:100] + bad[::2], good[100:] + bad[1::2]
    scorer, labels = quality.fit(documents(spark, train))
    assert labels.accuracy["few symbols"] > 0.7
    kept = {r.doc_id for r in quality.accepted(documents(spark, [*test, None, ""]), scorer).collect()}
    assert len(kept & set(range(50))) >= 48 and len(kept - set(range(50))) <= 2
    assert quality.fit(documents(spark, [None, ""]))[0] is None


# ------------------------------------------------------------------ neighbours

def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((700, 12)) * rng.uniform(0.5, 2, (700, 1))
    vectors[100:140] = vectors[100]  # a group of equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 12, 0), (902, [float("nan")] * 12, 0), (903, [1.0], 0), (904, [None] * 12, 0), (5, rows[5][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect()
    found = {(r.query_id, r.rank): r.vec_id for r in got}
    assert len(got) == len(found) == 35 * 10
    hits = 0
    for q in range(0, 700, 20):
        score = (vectors * vectors[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:10]
        hits += len({found[q, k + 1] for k in range(10)} & set(want))
    assert hits >= 0.9 * 350
    assert neighbours.nearest_neighbours(table.limit(0), table).collect() == []


# ------------------------------------------------------------------ personal data and secrets (all values are made up)

def test_personal_data(spark):
    forms = ["write to user{i}.x@mail.example.com", "call +1 (555) 010-{n}", "seen at 10.0.{i}.7"]
    texts = [f"In the morning they {forms[i % 3].format(i=i, n=1000 + i)} and left the harbour" for i in range(240)]
    model = personal_data.fit(documents(spark, texts))
    texts = ["é call (555) 010-2368 now", "mail a.b@c.example.org.", None, "", "only 12 words and 345 more", "999.1.1.1 or 4111 1111 1111 1111"]
    got = {r.doc_id: (r.certain, r.spans) for r in personal_data.personal_spans(documents(spark, texts), model).collect()}
    assert got[0][0] == "" and got[0][1].startswith("phone:")
    assert got[1] == ("email:5:22",) * 2 and got[2] == got[3] == got[4] == ("", "")
    assert got[5][0] == "card:13:32"
    masked = {r.doc_id: r.text for r in personal_data.masked(documents(spark, texts), model).collect()}
    assert masked[1] == "mail [email]." and masked[2] is None and masked[4] == texts[4]


def test_long_written_out_addresses_are_found():
    texts = [f"On that day they wrote to jane.doe{i}@cs.univ.ac.example and left the harbour" for i in range(60)]
    model = personal_data.train([x for t in texts for x in personal_data.lessons(t)])
    address = "first.last [at] cs [dot] univ [dot] ac [dot] example"
    assert personal_data.find_spans(f"They wrote to {address} and left", model)[1] == [("email", 14, 14 + len(address))]


def test_copies_and_plain_numbers_leave_room_for_examples(spark):
    texts = ["call +1 (555) 010-1234 now"] * 300 + ["\n".join(f"row {i} has 1234 5678 {i}" for i in range(1000, 9000))]
    texts += [f"seen at 10.0.{i}.7 today" for i in range(20)]
    rows = personal_data.drawn_lessons(documents(spark, texts), most=200).collect()
    kinds = [r.spans[0].kind if r.spans else "" for r in rows]
    assert len({r.text for r in rows}) == len(rows) == 200 and kinds.count("ip") == 20 and kinds.count("phone") == 2


def test_secrets_are_scanned_once(spark, tmp_path):
    key = "AKIA" + "Z9" * 8
    texts = [f"ü {key} x", f"ü {key} x", "Token: token: abcdefgh12", "api_key='abcd1234' " + "0af1" * 8, None, ""]
    ledger = f"{tmp_path}/ledger"
    secret_scan.open_ledger(spark, ledger)
    secret_scan.update_ledger(documents(spark, texts), ledger)
    first = secret_scan.read_ledger(spark, ledger).count()
    assert first == 4 * len(secret_scan.RULES)  # equal texts, and null and empty, are one content each
    secret_scan.update_ledger(documents(spark, [*texts, "a new text"]), ledger)
    assert secret_scan.read_ledger(spark, ledger).count() == first + len(secret_scan.RULES)
    found = secret_scan.path_findings(documents(spark, texts), ledger).select("doc_id", secret_scan.joined(F.col("findings")))
    assert {r[0]: r[1] for r in found.collect()} == {0: "access:2:22", 1: "access:2:22", 2: "", 3: "assign:0:17,hex:19:51", 4: "", 5: ""}


def test_long_logins_in_urls_are_found(spark, tmp_path):
    user, token = "deploy" * 20, "github_pat_" + "Ab3_" * 20 + "xy"  # made up for the test
    texts = [f"https://deploy:{token}@example.com/a/b.git", f"https://{user}:short@example.com", "https://example.com:80/a@b"]
    ledger = f"{tmp_path}/ledger"
    secret_scan.open_ledger(spark, ledger)
    secret_scan.update_ledger(documents(spark, texts), ledger)
    found = secret_scan.path_findings(documents(spark, texts), ledger).select("doc_id", secret_scan.joined(F.col("findings")))
    assert {r[0]: r[1] for r in found.collect()} == {0: f"login:5:{16 + len(token)}", 1: f"login:5:{15 + len(user)}", 2: ""}


def test_digest_is_stable():
    assert warc.sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").hexdigest().startswith("da39")
