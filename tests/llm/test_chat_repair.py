import itertools
import random

import pytest

from fieldtrials.llm import chat_repair as cr


def plain_cost(roles):
    """Cheapest repair by trying every labelling, merge and insertion."""
    best = [float("inf")]

    def walk(i, state, cost):
        if cost >= best[0]:
            return
        if i == len(roles):
            best[0] = min(best[0], cost + cr.INSERT_COST * len(cr.ENDINGS[state]))
            return
        for label in range(3):
            paid = cost + (0 if roles[i] == cr.ROLES[label] else cr.RELABEL_COST if roles[i] else
                           cr.NAME_COST * (1 + (label == 0)))
            if state == label:
                walk(i + 1, label, paid + cr.MERGE_COST)
            if label in cr.FOLLOWS[state]:
                walk(i + 1, label, paid)
            for new in cr.FOLLOWS[state]:
                if label in cr.FOLLOWS[new]:
                    walk(i + 1, label, paid + cr.INSERT_COST)

    walk(0, cr.START, 0.0)
    return best[0]


def test_blocks_give_the_cheapest_repair():
    rng = random.Random(6)
    for _ in range(60):
        roles = [rng.choice([*cr.ROLES, None]) for _ in range(rng.randrange(1, 7))]
        cuts = sorted(rng.sample(range(1, len(roles)), min(2, len(roles) - 1))) if len(roles) > 1 else []
        blocks = [roles[a:b] for a, b in itertools.pairwise([0, *cuts, len(roles)])]
        states = cr.block_states([cr.run_costs(b) for b in blocks])
        cost, state = 0.0, cr.START
        for block, (entry, end) in zip(blocks, states):
            assert entry == state
            for role, (label, merged, new) in zip(block, cr.repairs(block, entry, end)):
                step, way = cr.STEPS[role][state, label]
                assert way == (merged, new)
                cost, state = cost + step, label
            assert state == end
        assert cost + cr.INSERT_COST * len(cr.ENDINGS[state]) == pytest.approx(plain_cost(roles))


def test_cuts_do_not_change_the_repair():
    rng = random.Random(7)
    for _ in range(300):
        roles = [rng.choice([*cr.ROLES, None]) for _ in range(rng.randrange(2, 12))]
        cuts = sorted(rng.sample(range(1, len(roles)), min(3, len(roles) - 1)))
        repaired = []
        for ends in ([len(roles)], [*cuts, len(roles)]):
            blocks = [roles[a:b] for a, b in itertools.pairwise([0, *ends])]
            states = cr.block_states([cr.run_costs(b) for b in blocks])
            repaired.append([turn for block, way in zip(blocks, states) for turn in cr.repairs(block, *way)])
        assert repaired[0] == repaired[1]


def transcript(rows, conv):
    rows = [r for r in rows if r["conv_id"] == conv]
    rows.sort(key=lambda r: (r["turn"] is not None, r["turn"], r["part"]))
    return "".join(r["rendered"] for r in rows)


@pytest.mark.parametrize("block", [2, 1024])
def test_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block)
    # Chat turns made up for this test.
    turns = [(1, 0, "system", "S"), (1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "Assistant ", "c"),
             (2, 0, "assistant", "hi"), (3, 0, "user", None), (4, 0, None, "q"), (4, 1, "bot", "<|im_end|>"),
             (None, None, "user", "x"), (None, 5, "assistant", "y"), (5, 1, "user", "t"), (5, 1, "user", "t")]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, block int")
    rows = cr.repair_conversations(df).collect()
    assert len(rows) == len(turns)
    u, a, s, e = "<|im_start|>user\n", "<|im_start|>assistant\n", "<|im_start|>system\n", "<|im_end|>\n"
    assert transcript(rows, 1) == f"{s}S{e}{u}a\nb{e}{a}c{e}"
    assert transcript(rows, 2) == f"{u}{e}{a}hi{e}"
    assert transcript(rows, 3) == f"{u}{e}{a}{e}"
    assert transcript(rows, 4) == f"{u}q{e}{a}< |im_end|>{e}"
    assert transcript(rows, None) == f"{u}x{e}{a}y{e}"
    assert transcript(rows, 5) == f"{u}t\nt{e}{a}{e}"
    assert cr.repair_conversations(df.limit(0)).count() == 0


def test_blocks_stay_small_whatever_the_turn_numbers(spark, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK_TURNS", 16)
    # Chat turns made up for this test: many without a conversation or a number, many alike.
    turns = [(None, i % 2, ("user", "assistant")[i % 2], f"t{i % 50:02}") for i in range(400)]
    turns += [(1, None, "user", "same")] * 300 + [(2, 7, "user", f"q{i:03}") for i in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    placed = cr._placed(df, 4)
    assert max(r["count"] for r in placed.groupBy("conv_id", "block").count().collect()) <= 16
    assert placed.where("conv_id = 1").selectExpr("count(DISTINCT block)").first()[0] >= 300 / 16
    rows = cr.repair_conversations(df).collect()
    for conv, count in ((None, 400), (1, 300), (2, 300)):
        assert sorted(r["part"] for r in rows if r["conv_id"] == conv) == list(range(count))
    user, end = "<|im_start|>user\n", "<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert transcript(rows, 1) == user + "\n".join(["same"] * 300) + end
    assert transcript(rows, 2) == user + "\n".join(f"q{i:03}" for i in range(300)) + end
