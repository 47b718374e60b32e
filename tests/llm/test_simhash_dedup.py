import random

import numpy as np
import xxhash

from wicketry.llm.components import connected_components
from wicketry.llm.simhash_dedup import fingerprint, keep_first_of_each_group, near_duplicate_groups, near_links


def groups_of(fps, near):
    parent = {f: f for f in fps}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(fps):
        for b in fps[i + 1:]:
            if near(a, b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {f: root(f) for f in fps}


def same_groups(found, expected):
    assert len({(found.get(f, f), g) for f, g in expected.items()}) == len(set(expected.values())) == len(
        {found.get(f, f) for f in expected})


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four two three four É"
    words = "one two three four two three four É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) % 2**64 == expected
    assert fingerprint("one two", 3) % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(8)
    fps = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        fps.append(rng.choice(fps) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = sorted({int(np.uint64(f).astype(np.int64)) for f in fps})
    expected = groups_of(signed, lambda a, b: (a ^ b).bit_count() <= 3 if a ^ b >= 0 else ((a ^ b) % 2**64).bit_count() <= 3)
    table = spark.createDataFrame([(f,) for f in signed], "fp bigint")
    for limit in (200_000, 3):  # with the small limit, full keys are split further
        links = near_links(table, key_limit=limit)
        same_groups({r["node"]: r["component"] for r in connected_components(links).collect()}, expected)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)] + [(5000, 5000)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len({found[i] for i in range(201)}) == 1 and len({found[1000 + i] for i in range(301)}) == 1
    assert found[0] != found[1000] and 5000 not in found


def test_one_document_of_each_group_stays(documents, odd_texts):
    docs = documents([*odd_texts, (10, dict(odd_texts)[10]), (None, "")])
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert rows[1] == rows[2] == rows[3] == rows[None] == 1
    assert rows[6] == rows[15] == 6 and rows[9] == rows[10] == 9
    kept = keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    left = [r["doc_id"] for r in kept.collect()]
    assert sorted(left) == sorted(set(rows.values()))
    assert near_duplicate_groups(documents([])).count() == 0


def test_rows_without_an_id_and_repeated_rows_count_as_documents(documents):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("alpha", "beta", "gamma"))
    docs = documents([(None, one), (None, one), (None, two), (7, two), (7, two), (8, three), (8, one[:50]), (8, three)])
    left = sorted(((r["doc_id"], r["text"]) for r in keep_first_of_each_group(docs).collect()), key=str)
    assert left == sorted([(None, one), (7, two), (8, three), (8, one[:50])], key=str)
