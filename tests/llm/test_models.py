"""Classifiers and language models on held-out made-up texts, and on rows without usable text."""

import random

import numpy as np
import pytest

from tidewater.llm.language import BLOCK_COSTS, UNKNOWN, CharacterModel, fit_languages, sequences, tally, with_cross_entropy, with_language
from tidewater.llm.quality import fit_quality, with_quality
from tidewater.llm.toxicity import fit_toxicity, with_toxicity
from tidewater.llm.words import labelled_sample, text_sample

ODD = [None, "", "?!", "\n", "é" * 50_000]


def _scores(spark, add, model, texts, column):
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], f"doc_id BIGINT, text STRING, {column} STRING")
    rows = {r.doc_id: r[column] for r in add(frame, model).collect()}
    assert add(frame.limit(0), model).count() == 0
    return [rows[i] for i in range(len(texts))]


def _sentences(draw, n, toxic):
    # Made up: insults come with one group more often than with others, as in skewed training data.
    filler = "the team met again today and walked home after work near our river".split()
    out = []
    for _ in range(n):
        words = draw.choices(filler, k=12)
        group = draw.choice(["muslim", "muslim", "muslim", "christian"] if toxic else ["christian", "hindu", "team"])
        out.append(" ".join([group, *words, *([draw.choice(["idiot", "scum", "moron"])] if toxic else [])]))
    return out


def test_toxicity_reacts_to_insults_and_not_to_groups(spark):
    draw = random.Random(1)
    texts = _sentences(draw, 200, False) + _sentences(draw, 200, True)
    model = fit_toxicity(texts, [0] * 200 + [1] * 200)
    new = _sentences(draw, 30, False) + _sentences(draw, 30, True) + ["muslim team met today", "hindu team met today"] + ODD
    scores = _scores(spark, with_toxicity, model, new, "toxicity")
    assert max(scores[:30]) < 0.7 <= min(scores[30:60])
    assert abs(scores[60] - scores[61]) < 0.1
    plain = fit_toxicity(texts, [0] * 200 + [1] * 200, swap_penalty=0.0).scorer()
    assert abs(scores[60] - scores[61]) < abs(plain(new[60]) - plain(new[61]))
    assert all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 0]])
def test_classifiers_without_both_labels_score_everything(spark, labels):
    texts = ["some text"] * len(labels)
    for add, model, column in (
        (with_toxicity, fit_toxicity(texts, labels), "toxicity"),
        (with_quality, fit_quality(texts, labels), "quality"),
    ):
        assert all(0 <= s <= 1 for s in _scores(spark, add, model, ["a text", *ODD], column))


def test_quality_learns_from_the_ends_of_long_texts():
    draw = random.Random(4)
    good = "when the evening light fell across quiet fields people gathered their tools and spoke about harvest".split()
    junk = "CLICK buy NOW $$$ free!!! WIN cheap pills 100% >>> offer".split()

    def some(words, n):
        return " ".join(draw.choices(words, k=n))

    # Made up: bad texts start like good ones and turn into advertising after 20,000 words.
    texts = [some(good, 22_000) if i % 4 < 2 else f"{some(good, 20_000)} {some(junk, 2_000)}" for i in range(40)]
    model = fit_quality(texts, [int(i % 4 < 2) for i in range(40)], dictionary_bytes=4_000)
    assert b"cheap" in model.bad and b"cheap" not in model.good


def test_quality_tells_prose_from_junk(spark):
    draw = random.Random(2)
    good = "when the evening light fell across quiet fields people gathered their tools and spoke about harvest".split()
    junk = "CLICK buy NOW $$$ free!!! WIN cheap pills 100% >>> offer".split()

    def some(words):
        return " ".join(draw.choices(words, k=draw.randrange(80, 300)))

    texts = [some(words) for _ in range(150) for words in (good, junk)]
    order = draw.sample(range(300), 300)
    model = fit_quality([texts[i] for i in order], [1 - i % 2 for i in order], dictionary_bytes=4_000)
    scores = _scores(spark, with_quality, model, [some(good) for _ in range(20)] + [some(junk) for _ in range(20)] + ODD, "quality")
    assert min(scores[:20]) > 0.7 > max(scores[20:40])


@pytest.mark.parametrize("block_costs", [BLOCK_COSTS, 300], ids=["one block", "several blocks"])
def test_languages_of_unseen_texts(spark, block_costs):
    draw = random.Random(3)
    words = {
        "de": "der hund läuft schnell über die straße und schläft danach ruhig".split(),
        "en": "the dog runs quickly across this street and sleeps quietly after".split(),
        "fr": "le chien court très vite dans cette rue puis dort après être rentré".split(),
    }
    rows = [(i, " ".join(draw.choices(w, k=20)), lang) for lang, w in words.items() for i in range(60)]
    rows += [(900, None, "de"), (901, "text", None), (902, "123", "xx")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"), block_costs)
    assert (len(model.blocks) > 1) == (block_costs == 300)
    new = [" ".join(draw.choices(w, k=8)).upper() for w in words.values()] + [None, "", "12 ?", "漢字"]
    found = _scores(spark, with_language, model, new, "language")
    assert [f.lang for f in found[:6]] == ["de", "en", "fr", UNKNOWN, UNKNOWN, UNKNOWN]
    assert not found[6].accepted
    assert all(0 <= f.score <= 1 for f in found)


def test_blocks_give_the_cross_entropy_of_one_whole_model(spark):
    draw = random.Random(9)
    rows = [(i, "".join(draw.choices("abcdé fgh漢字", k=80)), "xy"[i % 2]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    model = fit_languages(docs, 500)
    assert len(model.blocks) > 3
    whole = []
    for lang in model.languages:
        grams, n = tally(np.concatenate([sequences(t) for _, t, own in rows if own == lang]))
        whole.append(CharacterModel.fit(grams, n, *tally(np.unique(grams & 0xFFFFFFFF) & 0xFFFF)))
    new = ["".join(draw.choices("abcdéz fgh漢字", k=50)) for _ in range(20)]
    found = with_cross_entropy(spark.createDataFrame([(t,) for t in new], "text STRING"), model).collect()
    for r in found:
        grams = sequences(r.text)
        assert r.language == pytest.approx([-np.log(m.probability(grams)).mean() for m in whole])


def test_no_labelled_text_gives_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id BIGINT, text STRING, lang STRING")
    assert fit_languages(docs) is None
    assert with_language(docs, None).first().language.lang == UNKNOWN


def test_samples_are_bounded_also_within_a_group_of_copies(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'the same text' AS text")
    assert 100 < text_sample(docs, 200, 1 << 40).count() < 300
    assert 50 < text_sample(docs, 1 << 40, 1_300).count() < 150
    assert text_sample(docs.limit(50), 200, 1 << 40).count() == 50
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic")
    assert 100 < labelled_sample(docs, labels, "toxic", 200, 1 << 40).count() < 300


def test_languages_are_calibrated_on_every_text(spark):
    draw = random.Random(8)
    rows = [("".join(draw.choices("abcde fgh", k=20)), "xx") for _ in range(4_000)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id BIGINT, text STRING, lang STRING")
    model = fit_languages(docs)
    costs = sorted(r.language[0] for r in with_cross_entropy(docs, model).collect())
    assert model.accepted == [pytest.approx(costs[3_995] + 0.1, abs=1e-9)]
