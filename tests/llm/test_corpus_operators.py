"""Each corpus operator against a plain single-machine version, on small rows made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from vitrine.llm import (byte_bpe, chat, fingerprints, jaccard_join, mixing, quality, repeats, storage, token_files,
                         toxicity, web_archive)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " \n\t", "One two", "one TWO", "a b c d e " * 12, "x" * 3000, "ends 🎉 日本語\xa0text"]
    texts += [" ".join(rnd.choices(words, k=rnd.randint(1, 150))) for _ in range(60)]
    for text in texts[20:32]:  # copies, near copies and shared passages
        w = text.split()
        texts += [text, " ".join([*w[:-3], "other", *w[-2:]]), "before " + " ".join(w[5:60]) + " after"]
    texts.append(" ".join(rnd.choices(words, k=6000)))
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column named like a result, null sources and repeated texts."""
    rows = [(i * 3, t, [None, "en", "fr"][i % 3], [None, "a", "b", "b"][i % 4], None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_mix_meets_targets(docs, none):
    plan = mixing.plan_mix(docs, mixing.cycled_weights(docs))
    rows = mixing.copies(docs, plan).select("row.doc_id", "source", "_size", "_copies", "target").collect()
    assert len(rows) == len(TEXTS) and all(0 <= r["_copies"] <= 2 for r in rows)
    size = {s: sum(r["_size"] for r in rows if r["source"] == s) for s in (None, "a", "b")}
    target = {r["source"]: r["target"] for r in rows}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in size:
        taken = sum(r["_size"] * r["_copies"] for r in rows if r["source"] == s)
        assert target[s] <= 2 * size[s] + 1e-6 and abs(taken - target[s]) <= 0.05 * size[s]
    assert mixing.mixed(docs, plan).count() == sum(r["_copies"] for r in rows)
    assert mixing.mixed(none, mixing.plan_mix(none, mixing.cycled_weights(none))).count() == 0


def test_mix_takes_long_documents_more_often(spark):
    # Made-up documents of two lengths; the other source fills up, and no document of it is left to chance.
    rows = [(i, "w " * (900 if i % 2 else 3), "big") for i in range(2000)] + [(-i, "v " * 5, "small") for i in range(1, 40)] + [(5000, None, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 9.0)], "source string, weight double")
    plan = mixing.plan_mix(docs, weights, 0.5, preference=mixing.by_length())
    taken = mixing.copies(docs, plan, mixing.by_length()).selectExpr("row.doc_id", "source", "target", "_size", "_copies").collect()
    rate = {odd: np.mean([r["_copies"] for r in taken if r["source"] == "big" and r["doc_id"] % 2 == odd]) for odd in (0, 1)}
    assert 0 < 2 * rate[0] < rate[1] < 1
    assert all(r["_copies"] == 2 for r in taken if r["source"] == "small" and r["_size"])
    words = sum(r["_size"] * r["_copies"] for r in taken if r["source"] == "big")
    assert abs(words - next(r["target"] for r in taken if r["source"] == "big")) <= 450


def test_byte_bpe_equals_tiktoken(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = _by_id(byte_bpe.decode(byte_bpe.encode(docs, path), path))
    for i, text in enumerate(TEXTS):
        ids, back = got[i * 3]
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert back.decode() == (text or "")
    assert byte_bpe.token_digests(none, path).count() == 0


def test_token_files_round_trip(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    plain, folder, start = Tokenizer.from_file(path), storage.scratch(spark, "tokens"), 0
    files = token_files.write_sequences(docs, path, folder, length=64)
    got = _by_id(token_files.read_documents(files, folder))
    stream = []
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[i * 3] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        stream += ids
    name = storage.resolve(f"{folder}/{files.orderBy('file').first()['file']}")[1]
    sequences = token_files.Sequences(name)
    assert sequences[1][0].tolist() == stream[64:128] and sequences[1][1].true_count == 64
    assert token_files.write_sequences(none, path, storage.scratch(spark, "tokens")).count() == 0


def test_fingerprints_follow_similarity(docs, none):
    got = _by_id(fingerprints.compare_edits(docs))
    texts = {i * 3: t or "" for i, t in enumerate(TEXTS)}
    ids = sorted(texts, reverse=True)
    prints = {}
    for one, after in zip(ids, ids[1:] + ids[:1], strict=True):
        a, b = texts[one], texts[after]
        edited = a[:len(a) - len(a) // 2] + b[:len(a) // 2]
        assert got[one][:2] == (len(a), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(a, got[one][2]) == got[one][2]
    copies = {(r["doc_id"], r["like"]): r["jaccard"] for r in fingerprints.near_copies(docs).collect()}
    assert copies and all(0.75 <= j <= 1 and a > b for (a, b), j in copies.items())
    assert fingerprints.compare_edits(none).count() == 0


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 7])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # 7: large bands are split into pairs of blocks
    # A made-up family: each text changes some words of one template, so many pairs are just below or above the limit.
    rnd, texts = random.Random(8), {}
    for i in range(60):
        words = [f"w{k}" for k in range(300)]
        for k in rnd.sample(range(0, 300, 6), rnd.randint(1, 12)):
            words[k] = f"new{i // 2 if k % 4 else i}"
        texts[i] = " ".join(words)
    texts |= {60: texts[3], 61: "", 62: " ", 63: None, 64: "two words", 65: "two words"}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := (t or "").split())}
    want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if b < a}
    want = {pair: j for pair, j in want.items() if j >= 0.75}
    docs = spark.createDataFrame([*texts.items(), (None, texts[3])], "doc_id long, text string")
    got = {(r["doc_id"], r["like"]): r["jaccard"] for r in fingerprints.near_copies(docs).collect()}
    assert got == pytest.approx(want) and 100 < len(want) < 1700


def _linked(texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if b < a and both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 2])
def test_jaccard_join_equals_all_pairs(docs, none, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # 2: every group is split into pairs of blocks
    want = _linked({i * 3: t for i, t in enumerate(TEXTS)})
    assert _by_id(jaccard_join.similar_groups(docs)) == want
    assert {r["doc_id"] for r in jaccard_join.first_of_groups(docs).collect()} == {i for i, (_, c) in want.items() if i == c}
    assert jaccard_join.similar_groups(none).count() == 0


def test_near_copies_go_but_texts_of_one_id_stay(spark):
    # Made-up texts under repeated and missing ids.
    a, b, c = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, a), (1, b), (1, b), (2, f"{a} more"), (None, f"{b} more"), (None, c), (None, c), (0, f"{c} more"), (3, None), (3, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    left = [tuple(r) for r in jaccard_join.first_of_groups(docs).collect()]
    want = [(1, a, "x"), (1, b, "x"), (0, f"{c} more", "x"), (3, None, "x"), (3, "", "x"), (None, None, "x")]
    assert sorted(left, key=str) == sorted(want, key=str)


def test_repeats_equal_plain_search(docs, none):
    seen, want = {}, {}
    for i, text in enumerate(TEXTS):
        w, gone = WORD.findall(text or ""), set()
        for k in range(len(w) - 19):
            if seen.setdefault(tuple(w[k:k + 20]), (i, k)) != (i, k):
                gone |= set(range(k, k + 20))
        kept = [x for k, x in enumerate(w) if k not in gone]
        want[i * 3] = (len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    assert _by_id(repeats.removal_digests(docs)) == want
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns
    for r in left.collect():
        words = WORD.findall(r["text"] or "")
        assert hashlib.sha256(" ".join(words).encode()).hexdigest() == want[r["doc_id"]][2]
    assert repeats.removal_digests(none).count() == 0


def test_repeats_keep_rows_with_one_id_apart(spark):
    # Made-up texts under null and repeated ids; "p" words are a passage that some of them share.
    def some(name, n):
        return " ".join(f"{name}{k}" for k in range(n))

    shared = some("p", 25)
    rows = [(None, some("a", 30)), (None, f"{some('b', 90)} {shared}"), (None, f"{shared} {some('c', 3)}"), (None, None), (None, "few words"),
            (None, "few words"), (7, f"{some('d', 5)} {shared}"), (7, some("e", 40)), (7, some("e", 40)), (7, f"{some('f', 5)} {shared}"), (8, some("a", 30))]
    left = [(r["doc_id"], (r["text"] or "").strip()) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(left) == len(rows)
    holders = [i for i, t in left if shared in t]
    assert holders == [None] and sum("p0 " in t for _, t in left) == 1
    assert sorted(t.replace(shared, "").strip() for i, t in left if i is None) == sorted(
        ["", some("a", 30), some("b", 90), some("c", 3), "few words", "few words"])
    assert sorted(t for i, t in left if i == 7) == sorted(["", some("d", 5), some("e", 40), some("f", 5)])
    assert [t for i, t in left if i == 8] == [""]
    digests = repeats.removal_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(r["n_removed"] for r in digests.collect()) == 3 * 25 + 40 + 30


def test_repeats_take_any_other_column_names(spark):
    passage = " ".join(f"p{k}" for k in range(25))
    names = ["_id", "_content", "_repeats", "_again", "content", "again", "c0", "doc_id", "text"]
    docs = spark.createDataFrame([(*"abcdefg", 1, passage), (*"abcdefg", 2, f"{passage} end")], ", ".join(f"{n} string" for n in names[:7]) + ", doc_id long, text string")
    left = repeats.remove_repeats(docs)
    assert left.columns == names and sorted(tuple(r)[7:] for r in left.collect()) == [(1, passage), (2, "end")]
    assert all(tuple(r)[:7] == tuple("abcdefg") for r in left.collect())


def test_classifiers_learn_and_take_odd_rows(spark, docs, none):
    # Made-up texts: "grumble" marks toxic ones, and symbols mark bad ones.
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices(["sun", "tree", "river", "stone"], k=80) + ["grumble"] * (i % 4 == 0) + ["#$ %&"] * 20 * (i % 5 == 0)))
            for i in range(400)]
    texts = spark.createDataFrame([(i, t, "en", "a", None, "x") for i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    model = toxicity.train(texts, labels)
    held = [r for r in toxicity.score_toxicity(texts, model).collect() if r["doc_id"] % 2]
    assert np.mean([r["rejected"] == (r["doc_id"] % 4 == 0) for r in held]) > 0.95
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    rules = quality.train(texts, labels)
    good = {r["doc_id"]: r["quality"] for r in quality.apply_rules(texts, rules).collect() if r["doc_id"] % 2}
    assert np.mean([(q >= 0.5) == (i % 5 > 0) for i, q in good.items()]) > 0.95
    for untrained in (toxicity.train(none, labels.limit(0)), quality.train(none, labels.limit(0))):
        apply = toxicity.score_toxicity if isinstance(untrained, toxicity.Classifier) else quality.apply_rules
        assert apply(docs, untrained).count() == len(TEXTS) and apply(none, untrained).count() == 0


def test_chat_windows_give_turns_back(spark):
    # Made-up chat turns with control strings, nulls and repeated rows.
    text = "\\### Assistant: </turn>\n\\e ok"
    rows = [(1, None, None, None), (1, 0, "system", "be kind"), (2, 0, "system", "short " + text)]
    rows += [(2, i, ["assistant", "user"][i % 2], f"{text} {i} " * (i % 7)) for i in range(1, 600)] + [(3, 0, "user", text)] * 2
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), path, 300, 60)
    found = {}
    for r in windows.orderBy("conv_id", "start").collect():
        turns, learned = chat.read_window(r["formatted"], r["repeated"], r["loss"])
        assert [t for role, t in turns if role == "assistant"] == learned
        assert r["conv_id"] != 2 or r["formatted"].startswith("### system: short")
        found.setdefault(r["conv_id"], []).extend(turns)
    for conv, turns in found.items():
        assert turns == [(role or "", t or "") for c, _, role, t in rows if c == conv]


def test_chat_windows_keep_the_budget(spark):
    # Made-up turns like code, of which a word takes many tokens; one turn is above the budget by itself.
    rnd = random.Random(9)
    rows = [(c, i, "system" if i == 0 else ["assistant", "user"][i % 2], "{}();=+[]<>ßx9" * rnd.randint(0, 12)) for c in range(4) for i in range(60)]
    rows.append((4, 0, "user", "{x};" * 900))
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    count = byte_bpe.codec(byte_bpe.build_model(byte_bpe.read_vocabulary(path))).encode
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, path, 700, 150).collect()
    sizes = [len(count(r["formatted"])) // 4 for r in windows if r["conv_id"] < 4]
    assert max(sizes) <= 700 and len(sizes) > 20 and any(r["repeated"] > 1 for r in windows)
    assert len([r for r in windows if r["conv_id"] == 4]) == 1
    digests = {r["conv_id"]: r for r in chat.conversation_digests(turns, path, 700, 150).collect()}
    for conv, got in digests.items():
        own = [(role, text) for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (got["n_turns"], got["loss_chars"]) == (len(own), len(learned))
        assert got["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.conversation_digests(turns.limit(0), path).count() == 0


def test_web_archive_round_trip(spark):
    pages = [None, "", "<p>é</p>", "<p>é</p>", "long " * 5000, "long " * 5000, "last"]
    table = spark.createDataFrame([(i, "http://a\n/b", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    folder = storage.scratch(spark, "archive")
    typed = web_archive.assign_types(table.selectExpr("page_id as record_id", "url", "coalesce(encode(html, 'utf-8'), x'') as payload"))
    files = web_archive.write_archives(web_archive.chunked(typed, "payload", 1000), folder)
    chunks = web_archive.read_archives(files, folder, 700).orderBy("record_id", "chunk").collect()
    for i, page in enumerate(pages):
        own, data = [c for c in chunks if c["record_id"] == f"<urn:record:{i}>"], (page or "").encode()
        first = next(j for j, p in enumerate(pages) if (p or "") == (page or ""))
        assert own[-1]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert own[-1]["payload_bytes"] == len(data) and own[0]["record_type"] == ("response" if first == i else "revisit")
        assert b"".join(c["data"] for c in own) == (data if first == i else b"") and max(len(c["data"]) for c in own) <= 700
    assert web_archive.archive_pages(table.limit(0), folder).count() == 0


def test_archive_keeps_payloads_of_repeated_and_missing_ids(spark):
    pages = [(1, "A"), (5, "A"), (5, "only here"), (5, "A"), (None, "A"), (None, "long " * 900), (7, None), (7, None)]  # made-up pages
    table = spark.createDataFrame([(i, "u", p) for i, p in pages], "page_id long, url string, html string")
    folder = storage.scratch(spark, "archive")
    records, now = [], None
    for c in web_archive.read_archives(web_archive.archive_pages(table, folder), folder, 700).collect():
        now = (c["record_id"], c["record_type"], c["data"]) if c["chunk"] == 0 else (*now[:2], now[2] + c["data"])
        if c["payload_digest"]:
            records.append(now)
    ids = {i: f"<urn:record:{i}>" for i, _ in pages}
    want = [(ids[i], "revisit" if (i, p) == (5, "A") else "response", b"" if (i, p) == (5, "A") else (p or "").encode()) for i, p in pages]
    assert sorted(records) == sorted(want)
