"""Language identification by accuracy on rows kept out of training, in languages made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import language

SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "su"], "bb": ["éch", "oul", "eau", "çon", "ment"], "cc": ["sch", "ung", "über", "keit", "ra"]}
SCHEMA = "doc_id long, text string, lang string, source string, score double, letters string"


def _text(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(21)
    names = rnd.choices(list(SYLLABLES), [6, 2, 1], k=900)
    rows = [(i, _text(rnd, lang, rnd.randint(1, 60)), lang, "x", 0.5, None) for i, lang in enumerate(names)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 $% 🎉", "bb"), (None, _text(rnd, "aa", 20), "bb"), (904, _text(rnd, "cc", 30), None),
           (905, _text(rnd, "cc", 300_000), "cc"), (905, _text(rnd, "aa", 9), "cc")]
    return spark.createDataFrame(rows + [(*r, None, None, None) for r in odd], SCHEMA).repartition(4)


def test_held_out_languages_are_told(docs):
    model = language.train(docs.where(~language.held_out()))
    rows = docs.select("doc_id", "text", "lang", language.held_out().alias("held_out")).collect()
    truth = {(r["doc_id"], r["text"]): r for r in rows}
    assert model.languages == sorted(SYLLABLES)
    found = language.identify(docs, model).collect()
    assert len(found) == len(truth) == 907
    by_id = {r["doc_id"]: r for r in found}
    held = [r for r in rows if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 900]
    assert len(held) > 120 and np.mean([by_id[r["doc_id"]]["lang_pred"] == r["lang"] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)
    assert all(by_id[i][1:] == ("und", 0.0, True) for i in (900, 901, 902))
    assert by_id[None]["lang_pred"] == "aa" and by_id[904]["lang_pred"] == "cc"
    assert {r["lang_pred"] for r in found if r["doc_id"] == 905} == {"aa", "cc"}


def test_nothing_learned_gives_undetermined(docs):
    assert language.train(docs.where("lang = 'zz'")) is None
    found = language.identify(docs, None)
    assert found.where("lang_pred = 'und' and rejected").count() == 907
    assert language.identify(docs.limit(0), None).count() == 0


def test_subwords_of_blocks_equal_those_of_whole_texts(monkeypatch):
    texts = pa.array(["Über die Straße", None, "a", "eau éch oul " * 30])
    rng = np.random.default_rng(1)
    model = language.Classifier(["x", "y"], rng.normal(size=(1 << language.BITS, language.SIZE)), rng.normal(size=(language.SIZE + 1, 2)))
    whole = model.probabilities(texts)
    monkeypatch.setattr(language, "BLOCK", 7)
    assert np.allclose(model.probabilities(texts), whole)
    assert np.allclose(np.concatenate([model.probabilities(texts.slice(k, 1)) for k in range(4)]), whole)
