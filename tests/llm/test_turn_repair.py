"""The cheapest edits against trying every list of edits; long conversations against short ones. All turns are made up."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from dimflow.llm import turn_repair as R

SOUND = re.compile("(s?(ua)+)?")


def all_edits(rows):
    """Every outcome as ``(cost, audit)``, with up to three inserted turns at each place."""
    options = []
    for initial, fault in rows:
        own = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            own += [(more, "K", initial or "x"), (2 + more, "R", "u"), (2 + more, "R", "a")]
        options.append(own)
    gaps = [(2 * len(x), "I" * len(x), "".join(x)) for n in range(4) for x in itertools.product("ua", repeat=n)]
    order = [x for option in options for x in (gaps, option)] + [gaps]
    best = {"": (0, "")}  # lightest per role string; longer strings than these cannot be cheapest
    for choices in order:
        step = {}
        for made, (cost, audit) in best.items():
            for more, edit, role in choices:
                value, key = (cost + more, audit + edit), made + role
                if key not in step or value < step[key]:
                    step[key] = value
        best = {k: v for k, v in step.items() if v[0] <= 3 * len(rows) and re.fullmatch("s?(ua)*u?", k)}
    return min(v for k, v in best.items() if SOUND.fullmatch(k))


def random_rows(rng, n):
    return [(rng.choice("ssuuuaaax") if rng.random() < 0.95 else "", rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(n)]


def cost_of(rows, audit):
    at, cost = iter(rows), 0
    for edit in audit:
        fault = next(at)[1] if edit != "I" else None
        cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == "truncated" and edit != "D")
    return cost


def test_cheapest_edits_equal_all_edits_tried():
    rng = random.Random(1)
    for _ in range(400):
        rows = random_rows(rng, rng.randrange(7))
        audit = R.cheapest_audit(rows)
        assert (cost_of(rows, audit), audit) == all_edits(rows), rows


def test_stretches_change_nothing(monkeypatch):
    rng = random.Random(2)
    cases = [random_rows(rng, rng.randrange(30)) for _ in range(150)]
    whole = [R.cheapest_audit(rows) for rows in cases]
    monkeypatch.setattr(R, "STRETCH", 3)
    assert [R.cheapest_audit(rows) for rows in cases] == whole


def test_faults():
    seen = set()
    assert [R.fault_of("user", t, seen) for t in (" \t\n", "Hi.", "Hi. ", "Hi.", "Hi", "Hi ")] == [
        "blank", None, None, "duplicate", "truncated", "truncated"]


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(4)
    rows = []
    for conv in [None, *range(25)]:
        for turn in range(rng.choice([1, 4, 60])):
            row = (conv, None if rng.random() < 0.05 else turn * 3, rng.choice(["system", "user", "assistant", None, "tool"]),
                   rng.choice([None, "", "Yes.", "No!", "Who", f"Made up {turn}."]), "other column")
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")


def test_repaired_conversations_are_sound_and_segments_change_nothing(spark, turns, monkeypatch):
    edits = R.repair_turns(turns)
    report = sorted(R.repair_report(edits).collect(), key=str)
    assert len(report) == 26
    kept = {}
    for r in sorted(edits.collect(), key=lambda r: (r.seg, r.place)):
        kept.setdefault(r.conv_id, "")
        if r.edit != "D":
            kept[r.conv_id] += r.role[0]
    assert all(SOUND.fullmatch(k) for k in kept.values())
    assert edits.where("edit <> 'I'").count() == turns.count()
    monkeypatch.setattr(R, "SEGMENT_TURNS", 8)
    cut = R.repair_turns(turns)
    assert cut.where("seg > 0").count() > 0
    assert sorted(R.repair_report(cut).collect(), key=str) == report


def test_hand_worked_report(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello"), (1, 5, "assistant", "So."), (1, 5, "assistant", "So.")]
    report = R.repair_report(R.repair_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))).first()
    # The copy goes (3). Either of the first two answers could go (3), or an empty user turn come between (2, and 1 for
    # the unfinished answer); all cost 6, and D comes first.
    assert report[:8] == (1, 3, 0, 1, 1, 2, 6, "KDKD"), report
    assert report.repaired_sha256 == R.hashlib.sha256(b"user:Hello.\nassistant:So.").hexdigest()


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert R.repair_report(R.repair_turns(empty)).count() == 0
