"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from martforge.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "日本", "ß"]
    rows = []
    for base in range(40):
        text = rnd.choices(vocabulary, k=rnd.choice([3, 5, 30, 120, 400]))
        for _ in range(rnd.choice([1, 2, 6])):
            copy = [rnd.choice(vocabulary) if rnd.random() < 0.02 else w for w in text]
            rows.append((len(rows), rnd.choice([" ", "\n", "\t "]).join(copy)))
    shared = rnd.choices(vocabulary, k=60)
    rows += [(len(rows) + i, " ".join(shared + rnd.choices(vocabulary, k=60))) for i in range(50)]
    family = rnd.choices(vocabulary, k=200)  # one large group whose members differ by up to the threshold
    rows += [(len(rows) + i, " ".join(rnd.choice(vocabulary) if rnd.random() < 0.015 else w for w in family)) for i in range(60)]
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "One"), (9004, "one"), (9005, "one two"), (9006, "x " * 30000), (9007, "X\x0b" * 9000)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], "doc_id long, text string, rep string, node string")
    got = near_duplicate_groups(docs.repartition(5), small_node=8).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_pairs_inside_a_family_just_under_the_threshold(spark):
    """All documents share a template and are 0.72 alike; two of each pair are 0.78 alike."""
    template, rows = " ".join(f"t{i}" for i in range(171)), []
    for doc in range(400):
        pair = [f"p{doc // 2}x{i}" for i in range(8)]
        rows.append((doc, " ".join([template, *pair, *(f"d{doc}x{i}" for i in range(25))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = brute_force(rows)
    assert [group for _, group in expected.values()] == [doc - doc % 2 for doc in range(400)]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == expected
    branched = near_duplicate_groups(docs, small_node=64).where("not kept").count()
    assert branched >= 0.97 * 200


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
