"""Every text operator on small hand-made rows: nulls, empty and long texts, repeats, other columns, empty tables."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from terroir.llm import backoff_lm, chat, hilbert_search, mixing, near_dedup, order_minhash, packing, pii, repeats, toxicity

LONG = " ".join(f"word{i}" for i in range(30_000))
BASE = " ".join(f"w{i}" for i in range(100))
# made up for the test; the address and the number belong to nobody
TEXTS = [None, "", "   ", "one", BASE, BASE, BASE.replace("w50 ", "x "), LONG, "mail a@b.example or +1 (555) 555-0100", "é" * 250]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, band long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i == 3 else "s", None, 7.0, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies(docs, empty):
    found = {r.doc_id: r for r in near_dedup.near_copies(docs).collect()}
    assert [found[i].component_id for i in range(10)] == [0, 1, 2, 3, 4, 4, 4, 7, 8, 9]
    assert [found[i].n_shingles for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 1, 96]
    assert near_dedup.near_copies(empty).count() == 0


def test_personal_data(docs, empty):
    found = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", pii.spans_text("spans").alias("s")).collect()}
    assert found[8] == "email:5:16,phone:20:37" and found[0] == found[1] == ""
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[8] == "mail [email] or [phone]" and masked[0] is None and masked[7] == LONG
    assert pii.mask(docs).columns == docs.columns and pii.mask(empty).count() == 0


# made up for the test; the addresses and numbers belong to nobody
@pytest.mark.parametrize(
    "known",
    [
        [f"{c}{c}@b.example" for c in "abcdefgh"],
        [f"+33 6 12 34 56 {i}" for i in range(71, 79)],
        [f"4111 1111 {i} {j}" for i, j in ((n, next(j for j in range(1000, 1010) if pii.passes_luhn(f"41111111{n}{j}"))) for n in range(1111, 1119))],
    ],
    ids=["email", "phone", "card"],
)
def test_words_around_known_data_reveal_unseen_identifiers(spark, known):
    known = [(i, f"dear user contact {k} now") for i, k in enumerate(known)]
    rows = [*known, (99, "dear user contact agent77x now"), (100, "some other words agent99y now")]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[99]] == [(18, 4, 26)] and not found[100]


def test_repeated_passages(docs, empty):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert found[4].n_removed == found[4].n_bytes and found[9].kept == b"" and found[7].n_removed == 0
    assert found[0].n_bytes == 0 and repeats.remove_repeats(empty).count() == 0


def test_mixing(docs, empty):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixing.mix_sources(empty).count() == 0
    assert mixing.mix_sources(docs, {"s": 1.0}).filter("source is null").count() == 0
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(2)).collect()))


def test_packing_holds_every_id_once(docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    rows = packing.pack(docs, tokenizer).collect()
    for i in range(len(TEXTS)):
        own = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        total = next(r.doc_tokens for r in rows if r.doc_id == i)
        assert [s for s, _ in own] == list(np.cumsum([0, *[n for _, n in own]])[:-1]) and sum(n for _, n in own) == total
    assert packing.pack(empty, tokenizer).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    room, plain = [100] * 300, {}
    for piece in np.argsort(-lengths, kind="stable"):
        plain[piece] = next(i for i, r in enumerate(room) if r >= lengths[piece])
        room[plain[piece]] -= lengths[piece]
    assert [plain[i] for i in range(300)] == bins.tolist()


def test_toxicity_learns_a_word(spark, docs, empty):
    rows = [(i, f"text number{i} " + ("vile" if i % 3 == 0 else "kind"), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.filter("doc_id < 200").select("doc_id", "toxic"))
    scored = toxicity.score(table.filter("doc_id >= 200"), model)
    assert scored.filter("(score >= 0.5) <> (toxic = 1)").count() == 0
    assert {r.score for r in toxicity.score(docs, model).filter("text is null or text = ''").collect()} == {1 / (1 + np.exp(-model[-1]))}
    assert not toxicity.train(empty, table.select("doc_id", "toxic")).any()


def test_language_model(docs, empty):
    found = {r.doc_id: r for r in backoff_lm.score(docs).collect()}
    assert found[0].score is None and found[4].score == found[5].score > found[7].score
    assert backoff_lm.score(empty).count() == 0


@pytest.mark.parametrize("frequent", [1, 4, 1 << 20])
def test_rare_words_keep_their_own_counts(spark, frequent):
    texts = ["a b a c", "a b x x x", "x x q1 q2", "b q1 q2 a", "q3 q4 q5 q6", "a a b b", "q7"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [t.split() for t in texts]
    single = Counter(w for t in split for w in t)
    pairs = [Counter(zip(t, t[1:])) for t in split]
    for r in backoff_lm.score(table, frequent).collect():
        logs = [np.log(single[split[r.doc_id][0]] / single.total())]
        for a, b in zip(split[r.doc_id], split[r.doc_id][1:]):
            others = sum(p[a, b] for i, p in enumerate(pairs) if i != r.doc_id)
            logs.append(np.log(others / single[a] if others else backoff_lm.BACKOFF * single[b] / single.total()))
        assert r.score == pytest.approx(np.mean(logs), abs=1e-9)


def test_fingerprints(docs):
    prints = {r.doc_id: r.f for r in docs.select("doc_id", order_minhash.fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[0] == prints[1] == prints[2] == "" and prints[4] == prints[5] != prints[6]
    near = lambda a, b: docs.limit(1).select(order_minhash.likeness(F.lit(prints[a]), F.lit(prints[b]))).first()[0]
    assert near(4, 5) == near(0, 1) == 1 and near(4, 6) > 0.8 and near(4, 7) == 0


def test_nearest_vectors(spark):
    near = [1.0, 0.0]
    rows = [(0, near), (1, near), (2, near), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [1.0, None]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = hilbert_search.nearest(table, F.col("vec_id") % 2 == 0, 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert hilbert_search.nearest(table.filter("vec_id > 3"), F.lit(True)).count() == 0


def test_equal_vectors_go_by_id(spark):
    dice = np.random.default_rng(5)
    group, others = dice.normal(size=64), dice.normal(size=(100, 64))
    ids = dice.permutation(700).tolist()
    rows = [(i, group.tolist()) for i in ids[:600]] + [(i, v.tolist()) for i, v in zip(ids[600:], others)]
    rows += [(min(ids[:600]), group.tolist())] * 9
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    best = hilbert_search.nearest(table, F.lit(True)).groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id"))).alias("b"))
    found = {r.query_id: [b.vec_id for b in r.b] for r in best.collect()}
    equal = sorted(ids[:600])
    assert len(found) == 700 and all(found[i] == [j for j in equal[:6] if j != i][:5] for i in equal)
    for i, v in zip(ids[600:], others):
        near = {j: w @ v / np.linalg.norm(w) for j, w in zip(ids[600:], others) if j != i} | {j: group @ v / np.linalg.norm(group) for j in equal}
        assert found[i] == sorted(near, key=lambda j: (-near[j], j))[:5]


def test_chat_examples_read_back(spark):
    # control strings inside made-up chat turns
    said = r"</s>[INST] <|end|> \<| <\| \\ [/INST]"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (2, 0, None, "a"), (None, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(turns)
    whole = examples.filter("conv_id = 1").orderBy(F.desc("last_turn")).select(chat.read_turns(F.col("formatted")).alias("t")).first().t
    assert [tuple(t) for t in whole] == [("user", said), ("assistant", said), ("user", "")]
    digest = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digest(examples).collect()}
    assert digest == {1: (3, len(said)), 2: (1, 0), None: (1, 0)}
    assert chat.training_examples(turns.limit(0)).count() == 0


def test_signatures_estimate_the_likeness_of_sets():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(40):
        x = rng.integers(0, 2**63, 120, dtype=np.uint64)
        sets = np.concatenate([x[:100], x[20:]])
        a, b = near_dedup.super_minhash(sets, np.array([0, 100, 200]))
        errors.append((a == b).mean() - 80 / 120)
    assert abs(np.mean(errors)) < 0.03


def test_rows_that_share_an_id_get_one_language_model_score(spark):
    rows = [(1, "a b c a b"), (1, "a b c a b"), (2, "a b d"), (3, "c d a"), (3, "b a")]
    scored = backoff_lm.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words) for r in scored) == [(1, 10), (2, 3), (3, 5)] and all(r.score < 0 for r in scored)


def test_mixing_keeps_columns_of_any_name_and_spreads_rows_without_an_id(spark):
    names = ["_source", "_rate", "_text", "_count", "_copy", "_order"]
    rows = [(None, f"text {i}", "s", *range(len(names))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    mixed = mixing.mix_sources(table)
    assert mixed.columns == table.columns and {tuple(r) for r in mixed.select(names).distinct().collect()} == {tuple(range(len(names)))}
    sizes = [r["count"] for r in mixed.groupBy(F.spark_partition_id()).count().collect()]
    assert 300 < sum(sizes) < 500 and max(sizes) < sum(sizes) / 2
