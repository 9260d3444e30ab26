"""Packing, mixing, fingerprints and near copies on small made-up rows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd

from almanac.llm import similar_texts
from almanac.llm.fingerprints import likeness, next_keys, sample_texts
from almanac.llm.links import components
from almanac.llm.mixing import mix_documents, plan_mix, source_mix
from almanac.llm.packing import END, pack_documents, plan_cuts
from almanac.llm.similar_texts import similar_groups
from almanac.llm.similar_vectors import audit_recall, similar_vector_groups
from almanac.llm.tokens import WordCoder, read_vocabulary

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def text(seed, words, of=400):
    chance = random.Random(seed)
    return " ".join(f"w{chance.randrange(of)}" for _ in range(words))


def test_cuts_cost_least():
    chance = random.Random(1)
    for _ in range(50):
        ends = np.cumsum([chance.randint(1, 5) for _ in range(12)])
        costs = np.array([chance.choice([0.0, 1.0, 4.0]) for _ in ends])
        best = {0: 0.0}
        for end, cost in zip(ends.tolist(), costs.tolist()):
            best[end] = min(v + 8 - (end - at) + cost for at, v in best.items() if end - at <= 8)
        cuts = plan_cuts(ends, costs, 8)
        price = dict(zip(ends.tolist(), costs.tolist()))
        assert best[int(ends[-1])] == sum(8 - (b - a) + price[b] for a, b in zip([0, *cuts.tolist()], cuts.tolist()))


def test_packing_holds_every_token_once(spark):
    rows = [(1, "One. Two."), (2, None), (3, ""), (4, text(1, 3000)), (5, text(2, 100)), (6, "x" * 4000)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), VOCABULARY, capacity=256).collect()
    coder = WordCoder(read_vocabulary(None, VOCABULARY))
    ids = {key: np.append(x, END).astype("<u4") for (key, _), x in zip(rows, coder.encode([t.encode() if t else None for _, t in rows]))}
    at, windows = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert (at[p.doc_id], windows[p.sequence_id], len(ids[p.doc_id])) == (p.start, p.offset, p.doc_tokens)
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        at[p.doc_id] += p.length
        windows[p.sequence_id] += p.length
    assert at == {key: len(x) for key, x in ids.items()} and max(windows.values()) <= 256


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, text(i, 5 + i % 50), f"s{i % 3}" if i % 7 else None) for i in range(600)] + [(1000, None, "s1"), (1001, "one two", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = plan_mix(docs, block_words=500, shards=5)[0].collect()
    assert len(taken) == len(rows) and all(0 <= r.copies <= 3 for r in taken)
    sources = defaultdict(list)
    for r in taken:
        sources[r.source].append(r)
    for own in sources.values():
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 20
    assert sources["tiny"][0].target == 6
    mixed = [r.doc_id for r in mix_documents(docs, block_words=500, shards=5).collect()]
    assert sorted(mixed) == sorted(r.doc_id for r in taken for _ in range(r.copies))
    assert plan_mix(docs.limit(0))[0].count() == 0


def test_likeness_follows_the_weighted_overlap(spark):
    phrases = [f"alpha{i} beta{i} gamman" for i in range(400)]
    rows = [(0, " ".join(phrases[:200])), (1, " ".join(phrases[100:300])), (2, " ".join(phrases[:200])), (3, None), (4, "")]
    found = sample_texts(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    pairs = found.toDF("a", "x").join(found.toDF("b", "y")).select("a", "b", likeness("x", "y").alias("near"))
    near = {(r.a, r.b): r.near for r in pairs.collect()}
    assert near[0, 2] == near[3, 4] == 1 and abs(near[0, 1] - 1 / 3) < 0.3 and near[0, 3] == 0


def test_likeness_on_average_and_after_a_small_edit_in_every_script(spark):
    draw = random.Random(3)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(4000)),
             " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(800)),
             "".join(chr(draw.randrange(0x0E01, 0x0E2F)) for _ in range(4000)),
             "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789+/", k=8000))]
    pairs = [(text, text[:1500] + "#" + text[1501:]) for text in texts]
    phrases = [f"alpha{i} beta{i} gamman" for i in range(4000)]
    pairs += [tuple(" ".join(phrases[at:at + 50]) for at in (100 * i, 100 * i + 25)) for i in range(36)]
    rows = [(i, side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)]
    found = {(r.i, r.side): r.samples for r in sample_texts(spark.createDataFrame(rows, "i long, side int, text string"), ["i", "side"]).collect()}
    near = [np.mean(np.equal(found[i, 0], found[i, 1])) for i in range(len(pairs))]
    assert min(near[:len(texts)]) > 0.9, near
    assert abs(np.mean(near[len(texts):]) - 1 / 3) < 0.05, near


def test_next_key_wraps_around(spark):
    keys = [5, 1, 9, 3, 70, 20]
    found = next_keys(spark.createDataFrame([(k,) for k in keys], "k long"), "k").collect()
    assert {r.k: r.next for r in found} == {1: 3, 3: 5, 5: 9, 9: 20, 20: 70, 70: 1}


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 100), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_groups(rows):
    sets, root = {}, {key: key for key, _ in rows}
    for key, value in rows:
        words = (value or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    def find(x):
        return x if root[x] == x else find(root[x])
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


def test_near_copies_against_brute_force(spark):
    chance, rows = random.Random(5), [(0, None), (1, " "), (2, "a b"), (3, "A  b"), (4, "a b c")]
    shared = text(77, 60)
    for group in range(12):
        base = text(group, chance.choice([8, 30, 120, 400])).split()
        for _ in range(12):
            words = list(base)
            for _ in range(chance.randint(0, max(1, len(base) // 30))):
                words[chance.randrange(len(words))] = f"new{chance.random()}"
            rows.append((len(rows), " ".join(words) + (" " + shared if group % 4 == 0 else "")))
    chance.shuffle(rows)
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows)


def test_similar_vectors_against_brute_force(spark):
    chance = np.random.default_rng(2)
    base = chance.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + chance.normal(size=8) * 0.08).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, (2 * np.array(rows[0][1])).tolist(), 0), (302, rows[0][1], None), (303, None, 0), (304, [0.0] * 8, 0),
             (305, [float("nan")] + [1.0] * 7, 0), (306, [], 0), (307, [None] + [1.0] * 7, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    groups = similar_vector_groups(vectors)
    found = {r.vec_id: r.n_links for r in groups.collect()}
    unit = np.array([r[1] for r in rows[:302]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:302]])
    true = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    assert all(found[i] == 0 for i in range(302, 308)) and len(found) == len(rows)
    assert sum(found.values()) >= 0.9 * true.sum() and all(found[i] <= true[i] for i in range(302))
    assert audit_recall(vectors, groups) >= 0.9


def test_dense_groups_of_vectors_keep_their_links(spark):
    chance = np.random.default_rng(3)
    unit = np.concatenate([chance.normal(size=(1, 16)) + chance.normal(size=(12_000, 16)) * 0.07, chance.normal(size=(3000, 16))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = pd.DataFrame({"vec_id": range(len(unit)), "embedding": unit.tolist(), "label": 1})
    found = similar_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id").sort_index()
    true = np.concatenate([(x @ unit.T >= 0.98).sum(axis=1) - 1 for x in np.array_split(unit, 30)])
    assert true[:12_000].mean() > 5000
    assert abs(found["n_links"] - true).sum() <= 1e-6 * true.sum()


def test_near_copies_in_crowded_signatures(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "CROWD", 10)
    chance, shared = random.Random(9), text(1, 700, 10_000)
    rows = [(i, shared + " " + text(i, chance.choice([100, 500]), 10_000)) for i in range(60)]
    rows += [(100 + i, rows[i][1] + " and more") for i in range(0, 60, 7)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows)


def test_dealt_copies_equal_the_plan(spark, tmp_path):
    # Texts made up for the test; some sources hold more words than others.
    docs = spark.createDataFrame([(i, "w " * (i % 40), "abc"[i % 7 % 3] if i % 11 else None) for i in range(600)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    planned = {r.doc_id: r.size * r.copies for r in plan_mix(docs)[0].collect()}
    assert {r.doc_id: r.taken for r in source_mix(spark, str(tmp_path)).collect()} == planned
