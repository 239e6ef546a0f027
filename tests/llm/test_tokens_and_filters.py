"""Filter audit, byte-pair encoding and token alignment against plain versions of them, on small and odd rows."""

import hashlib
import os
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from terroir.llm import bpe, filter_audit, packing, pii, queries, token_alignment

SCHEMA = "doc_id long, text string, source string, quality int, number int, block long, links long"
CAPITALS, BLANKS = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), " \t\n\x0b\f\r"
LONG = " ".join(f"word{i}" for i in range(40_000))
# made up for the test: white space, contractions, control strings, marks and letters of several scripts
TEXTS = [
    None, "", "   ", "it's  'tis we'll'll ''s I'M x'rex'vey", "<|endoftext|> a<|ENDOFTEXT|>b <| </s> <s>", "Été É ΑΣ İ ﬁ 中文 12３ ½",
    "a\x00b \x1c c\x7f\r\n\n\ty", "a▁b", "one two " * 150, "one two " * 150, "SHOUT & more", "é" * 3000 + "!?" * 500, LONG, "👍🏽 1️⃣    x　 y ",
    "a  b", " a", "a ", "a\n \n b", "a\n b\u2003 c", "x\u00a0 y z", "plain words, parted by single spaces; it's 12345 naïve x\ty",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def content():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 2}", 1, 2, 3, 4) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id", "s0", 1, 2, 3, 4)], SCHEMA).repartition(3)


def plain_audit(rows, labels):
    """Apply the filters one after the other, for every order."""
    first = {}
    for i, text, _ in sorted(rows):
        first.setdefault(text, i)
    fails = {}
    for i, text, _ in rows:
        words = "".join(" " if c in BLANKS else c for c in text).split(" ")
        words = [w for w in words if w]
        fails[i] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum(c in CAPITALS for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": first[text] != i,
        }
    out = {}
    for part in {p for _, _, p in rows}:
        own = [i for i, _, p in rows if p == part]
        taken = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                redundant = sum(fails[i][name] for i in own if i not in left)
                left = [i for i in left if not fails[i][name]]
                unique = sum(fails[i][name] and sum(fails[i].values()) == 1 for i in own)
                marks = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, order, step] = [len(left), len(gone), redundant, unique, *marks]
                taken[name] += len(gone)
        for (p, order, step), row in out.items():
            if p == part:
                row.append(taken[order[step - 1]])
    return out


def test_audit_equals_filters_applied_in_turn(spark):
    dice = np.random.default_rng(7)
    texts = ["", "a b", "A B $", "x " * 250, " ".join(map(str, range(220))), " ".join(map(str, range(300))) + " X" * 40, "q#\x0b" * 210]
    rows = [(i, texts[dice.integers(len(texts))], f"s{dice.integers(3)}") for i in dice.permutation(80).tolist()]
    labels = {i: (int(dice.integers(2)), int(dice.integers(2))) for i in range(0, 80, 2)}
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(0, None, None)], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit(table, marks).collect()}
    assert found == plain_audit(rows, labels)


def test_audit_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(8, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs, labels)
    first = {r.part: r.kept + r.removed for r in found.filter("step = 1 and filter_order = 'EABCD'").collect()}
    assert first == {"": 1, "s0": 13, "s1": 9} and found.count() == 3 * 600
    # the empty text equals the null one, and three rows hold one text, the labelled row twice
    assert found.filter("filter_order = 'EABCD' and step = 1").groupBy().sum("removed", "good_lost").first()[:] == (3, 1)
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_ids_and_decoded_texts_are_those_of_the_tokenizer(spark, docs, content):
    tokenizer = bpe.encoder(content).tokenizer
    rows = bpe.decode(bpe.encode(docs, content), content).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    lists = spark.createDataFrame([(1, None), (2, []), (3, [512, 256])], "doc_id long, ids array<int>").coalesce(1)
    assert [r.decoded for r in bpe.decode(lists, content).orderBy("doc_id").collect()] == [None, "", "in !</w>"]
    assert bpe.encode(docs.limit(0), content).count() == 0


def test_fragments_of_random_texts(content):
    dice, letters = np.random.default_rng(2), list("ab'sStmdrevlq<|> \n19!?.é’́Σ")
    texts = ["".join(dice.choice(letters, dice.integers(40))) for _ in range(3000)]
    tokens = bpe.FragmentEncoder(content)
    ids, ends = tokens.encode(pa.array(texts))
    plain = tokens.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [e.ids for e in plain] == [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]


def test_known_fragments_stay_within_their_limit(content, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_FRAGMENTS", 50)
    tokens = bpe.FragmentEncoder(content)
    for start in range(0, 400, 40):
        texts = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(start, start + 40)]
        ids, _ = tokens.encode(pa.array(texts))
        assert ids.tolist() == [i for e in tokens.tokenizer.encode_batch(texts, add_special_tokens=False) for i in e.ids]
        assert tokens.known.known.size <= 50
    ids, _ = tokens.encode(pa.array([LONG]))
    assert ids.tolist() == tokens.tokenizer.encode(LONG, add_special_tokens=False).ids


def plain_alignment(texts):
    """Token spans compared pair by pair, by the tokenizers' own encoders."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    alphabet = bpe.byte_alphabet()
    linked, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in whole.id_to_token(i))) for i in whole.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if b"".join(t for _, t in a) != b"".join(t for _, t in b) or b"".join(t for _, t in b) != (" " + text).encode():
            a = b = []
        ends = [np.cumsum([0, *[len(t) for _, t in side]]) for side in (a, b)]
        links = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        cuts = sorted(set(ends[0][1:].tolist()) & set(ends[1][1:].tolist()))
        groups, before = [], 0
        for cut in cuts:
            sides = [[str(i) for (i, _), e in zip(side, end[1:]) if before < e <= cut] for side, end in zip((a, b), ends)]
            groups.append("|".join(",".join(s) for s in sides))
            before = cut
        linked.append((len(a), len(b), ";".join(groups), len(cuts), [(a[i][0], b[j][0]) for i, j in links]))
        counts.update(set(linked[-1][4]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (n_a, n_b, cuts, len(links), groups, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
        for n_a, n_b, groups, cuts, links in linked
    ]


def test_alignment_equals_comparing_all_spans(spark, docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 3000)
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    content = queries.tokenizer_json(name="byte_bpe_50k.json")
    small = docs.filter("doc_id is null or doc_id <> 12")
    texts = [(r.doc_id, r.text or "") for r in small.collect()]
    expected = sorted(zip([-1 if i is None else i for i, _ in texts], plain_alignment([t for _, t in texts])))
    found = token_alignment.align(small, content, model).collect()
    plain = [(-1 if r.doc_id is None else r.doc_id, (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)) for r in found]
    assert sorted(plain) == expected
    assert token_alignment.align(docs.limit(0), content, model).count() == 0
    digests = {r.doc_id: r.groups for r in token_alignment.align(small, content, model, digest=True).collect()}
    assert digests == {r.doc_id: r.groups and hashlib.sha256(r.groups.encode()).hexdigest() for r in found}


def test_copies_lie_in_different_sequences(spark, content):
    rows = [(i % 5, f"text {i % 5} " * (20 + i % 5)) for i in range(60)] + [(None, "x")] * 3
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), content)
    assert packed.filter("doc_id is not null").groupBy("doc_id", "sequence_id").count().filter("count > 1").count() == 0
    assert packed.count() == 63


def test_counts_of_each_kind_of_personal_data(spark, tmp_path):
    # made up for the test; the addresses and numbers belong to nobody
    rows = [(1, "a@b.example or 10.0.0.1 or 10.0.0.2"), (2, "card 4111 1111 1111 1111"), (3, "+33 6 12 34 56 78"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert found == {1: (1, 2, 0, 0), 2: (0, 0, 1, 0), 3: (0, 0, 0, 1), 4: (0, 0, 0, 0)}
