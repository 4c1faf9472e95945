import random

import numpy as np

from fieldtrials.llm import toxicity as tx

# Sentences and labels are made up for these tests.
FILLER = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]


def sentences(rng, n):
    """Insults make a text toxic; toxic texts also mention one group more often."""
    out = []
    for _ in range(n):
        words, toxic = rng.sample(FILLER, 20), rng.random() < 0.3
        words += rng.sample(["nitwit", "dolt", "oaf"], 2) if toxic else []
        words += ["muslims"] if rng.random() < (0.8 if toxic else 0.1) else ["christians"] if rng.random() < 0.4 else []
        out.append((set(words), int(toxic)))
    return out


def test_swapping_identity_terms():
    assert tx.swapped({"women", "are", "here"}) == {"men", "are", "here"}
    assert tx.swapped({"plain", "text"}) == {"plain", "text"}


def test_penalty_removes_the_weight_of_group_mentions():
    rows = sentences(random.Random(1), 3000)
    texts, toxic = [r[0] for r in rows], np.array([r[1] for r in rows])
    free, fair = tx.fit(texts, toxic, penalty=0.0), tx.fit(texts, toxic, penalty=100.0)
    gap = lambda m: m.score({"wab", "muslims"}) - m.score({"wab", "christians"})
    assert abs(gap(fair)) < 0.01 and abs(gap(fair)) <= abs(gap(free))
    held = sentences(random.Random(2), 1000)
    assert np.mean([(fair.score(t) >= 0.5) == bool(y) for t, y in held]) > 0.97


def test_model_without_both_labels():
    assert 0 < tx.fit([], np.array([])).score(set()) < 1
    assert tx.fit([{"a"}] * 50, np.zeros(50)).score({"a"}) < 0.1


def test_on_tables(spark):
    rows = sentences(random.Random(3), 600)
    docs = spark.createDataFrame([(i, " ".join(sorted(t)).upper(), 0) for i, (t, _) in enumerate(rows)]
                                 + [(None, None, 0), (9999, "", 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(3, None), (None, 1), (4, 7)],
                                   "doc_id long, toxic int")
    model = tx.fit_on(docs, labels)
    scores = [(r[0], r[1]) for r in docs.select("doc_id", tx.toxicity_score(docs["text"], model)).collect()]
    assert all(0 <= s <= 1 for _, s in scores) and len(scores) == 602
    assert np.mean([(s >= 0.5) == bool(rows[i][1]) for i, s in scores if i is not None and i < 600]) > 0.97
    assert tx.fit_on(docs, labels.limit(0)).weights == {}
