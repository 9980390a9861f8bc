"""Similar documents, benchmark leaks, nearest vectors and toxicity, against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tributary.llm import decontaminate, jaccard_join, neighbours, toxicity

DRAW = random.Random(9)
VOCABULARY = ["".join(DRAW.choice("abcdefghij") for _ in range(5)) for _ in range(500)]


def prose(words):
    return [DRAW.choice(VOCABULARY) for _ in range(words)]


def near_copies():
    """Made-up documents: families with one to eight words changed, exact copies, odd rows."""
    rows = []
    for _ in range(6):
        base = prose(120)
        for changes in range(9):
            words = list(base)
            for _ in range(changes):
                words[DRAW.randrange(len(words))] = DRAW.choice(VOCABULARY)
            rows.append(" ".join(words))
    rows += [rows[0]] * 5 + ["", None, "", "!!", "one two", "one two", "One, two!"] + [" ".join(prose(50)) for _ in range(20)]
    return [(i, t, "x", None) for i, t in enumerate(rows)]


def test_links_match_brute_force(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, n long")
    sets = [set(jaccard_join.shingles(t or "").tolist()) for _, t, _, _ in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
             for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    # groups are compared in several blocks
    found = jaccard_join.link_documents(docs, block_texts=5).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == \
        {i: (group[i], len(links[i])) for i in range(len(rows))}
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_texts_of_signs_stay_once(spark):
    texts = ["\u2764\ufe0f", "\u0301\u0302", "\u24b6", "\u00bd", "\u2460 \u2461", "!!", "", None, "\u00e9\u00e8", "some words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = jaccard_join.keep_one_of_each(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == list(enumerate(texts))


def test_columns_may_have_any_name(spark):
    words = " ".join(prose(30))
    rows = [(1, words, "a", "b", 5), (2, words, "c", "d", 6), (3, "other words", "e", "f", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _digest string, _n int")
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_distance_matches_the_full_table():
    for _ in range(100):
        item, text = ("".join(DRAW.choice("ab c") for _ in range(n)) for n in (DRAW.randint(1, 12), DRAW.randint(0, 30)))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, p in enumerate(item):
                new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert decontaminate.Pattern(item, 0).best(text)[0] == best


def test_leaks_with_few_edits_are_found_and_clean_texts_stay(spark):
    items = [" ".join(prose(20)) for _ in range(5)] + ["short", None]
    leak = items[1].replace("a", "", 1).upper().replace(" ", ",\n", 3)
    texts = [f"{' '.join(prose(300))} {items[0]} {' '.join(prose(9))}", leak, " ".join(prose(400)), "", None, items[0][:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.find_items(docs, bench, block_items=2).collect()}
    assert set(found) == {(0, 0), (1, 1)} and found[0, 0]["distance"] == 0 and found[1, 1]["distance"] == 1
    assert texts[0][found[0, 0]["start_char"]:found[0, 0]["end_char"]] == items[0]
    assert {r["doc_id"] for r in decontaminate.drop_leaked(docs, bench).collect()} == {2, 3, 4, 5}
    assert decontaminate.find_items(docs, bench.limit(0)).count() == 0


def test_short_items_and_items_without_a_key_are_found(spark):
    unnamed = " ".join(prose(20))
    texts = ["Say: what is  TWO plus two?", "what is two plus twofold", "somewhat is two plus two", f"so {unnamed} it is",
             "what is two plus two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is two plus two?"), (None, unnamed), (2, "?!")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): texts[r["doc_id"]][r["start_char"]:r["end_char"]]
             for r in decontaminate.find_items(docs, bench).collect()}
    assert found == {(0, 1): "what is  TWO plus two", (4, 1): texts[4]}
    assert {r["doc_id"] for r in decontaminate.drop_leaked(docs, bench).collect()} == {1, 2}


def test_nearest_vectors_reach_their_recall(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(3000, 16)).astype("float32")
    vectors[1000:1400] = vectors[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, block=100).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 3000, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [r for r, _ in mine] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in mine} & set(best.tolist()))
    assert hits >= 0.9 * 300
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_queries_apart_from_the_clusters_find_their_nearest(spark):
    random_ = np.random.default_rng(2)
    vectors = np.repeat(random_.normal(size=(60, 24)), 20, axis=0)
    vectors += 0.01 * random_.normal(size=vectors.shape)
    vectors[::50] = random_.normal(size=(24, 24))  # every query lies outside the clusters
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for n in (1200, 4, 1):  # small tables return all candidates
        found = neighbours.nearest(frame.where(F.col("vec_id") < n), F.col("vec_id") % 50 == 0, block=500).collect()
        for query in range(0, n, 50):
            score = np.round(unit[:n] @ unit[query], 12)
            score[query] = -2
            best = np.lexsort((np.arange(n), -score))[:min(5, n - 1)]
            assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best.tolist()


def test_toxicity_is_learnt_from_labels(spark):
    insults = ["grubling", "snotface", "dimwort"]  # made-up insults for the test

    def text(toxic):
        words = prose(150)
        for _ in range(3 * toxic):
            words[DRAW.randrange(150)] = DRAW.choice(insults)
        return " ".join(words)

    labels = [(i, i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, text(t)) for i, t in labels] + [(900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([(i, int(t)) for i, t in labels if i < 300], "doc_id long, toxic int")
    model = toxicity.fit(docs, known)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model, keep=["doc_id"]).collect()}
    right = sum((scores[i] >= 0.5) == t for i, t in labels if i >= 300)
    assert right >= 95 and all(0 <= s <= 1 for s in scores.values()) and scores[900] < 0.5
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    nothing = toxicity.fit(docs, known.limit(0))
    assert toxicity.score(docs, nothing).count() == 402


def test_rare_toxic_words_are_learnt_beside_common_ones():
    common, rare = ["grubling", "snotface"], ["vostepik", "mulkrana", "zirpotel"]  # made-up insults for the test

    def text(insults):
        words = prose(150)
        for place in DRAW.sample(range(150), 6 if insults else 0):
            words[place] = DRAW.choice(insults)
        return " ".join(words)

    copied = text([]) + " onlyhere"
    toxic = [text(common) for _ in range(240)] + [text(rare) for _ in range(30)] + [copied] * 30
    model = toxicity.fit_texts(toxic, [text([]) for _ in range(600)])
    assert b"onlyhere" not in model.toxic
    score = model.scorer()
    assert (score([text(rare) for _ in range(50)]) >= 0.5).sum() >= 45
    assert (score([text([]) for _ in range(50)]) >= 0.5).sum() <= 2


def test_toxic_words_late_in_a_text_are_learnt(spark):
    # a made-up insult for the test, far behind ordinary words
    late = [(i, " ".join(prose(4000) + ["grubling"] * (i % 2) * 40 + prose(5))) for i in range(60)]
    docs = spark.createDataFrame(late, "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i, _ in late], "doc_id long, toxic int"))
    assert b"grubling" in model.toxic
