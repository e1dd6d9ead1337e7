"""Which message an answer belongs to, on mail made up for the test."""

import random
from fractions import Fraction

from adlytics.llm import quotations

SCHEMA = "message_id long, sent long, role string, text string"


def parents(spark, rows, period=10):
    return {r.message_id: r.parent_id for r in quotations.conversations(spark.createDataFrame(rows, SCHEMA), period).collect()}


def mail(own, quoted=()):
    """Passages with a blank line between them, below those quoted."""
    return "\n\n".join(["\n>\n".join(f"> {p}" for p in quoted), "\n\n".join(own)])


def test_a_common_line_does_not_decide(spark):
    question = ["How do I start the engine?", "Thanks!"]
    rows = [(1, 1, "user", mail(question)), (2, 2, "user", mail(["The invoice is wrong.", "Thanks!"])),
            (3, 3, "user", mail(["Turn the key."], question)), (4, 4, "user", mail(["Which invoice?"], ["Thanks!"]))]
    assert parents(spark, rows) == {1: None, 2: None, 3: 1, 4: 2}


def test_links_match_a_plain_search(spark):
    rng = random.Random(11)
    common, sent = ["Hi", "Thanks", "See you", "Best wishes"], []
    for i in range(300):
        own = rng.sample(common, rng.randrange(1, 4)) + [f"remark {rng.randrange(250)}" for _ in range(rng.randrange(2))]
        rng.shuffle(own)
        quoted = rng.choice(sent)[1] if sent and rng.random() < 0.8 else []
        quoted = quoted[:rng.randrange(1, 5)]
        sent.append((i, own, quoted))
    units = lambda passages: {*passages, tuple(passages)} if passages else set()  # each one, and all together
    writers = {}
    for i, own, _ in sent:
        for u in units(own):
            writers.setdefault(u, []).append(i)
    want = {}
    for i, _, quoted in sent:
        scores = {}
        for u in units(quoted):
            earlier = [j for j in writers.get(u, ()) if j < i]
            if earlier:
                scores[earlier[-1]] = scores.get(earlier[-1], 0) + Fraction(1_000_000 // len(writers[u]))
        want[i] = max(scores, key=lambda j: (scores[j], j)) if scores else None
    rows = [(i, i, "user", mail(own, quoted)) for i, own, quoted in sent]
    rng.shuffle(rows)
    assert parents(spark, rows, period=7) == want
