"""Each stage of the corpus pipeline on small rows with odd ids. All texts are made up for the tests."""

import random
from collections import Counter

import pytest
from sharescope.llm import secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], SCHEMA).repartition(3)


def _left(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


@pytest.mark.parametrize("learnt", ["mixed letters", "key with dashes"])
def test_formats_of_credentials(learnt):
    """Hits among further credentials of a learnt format, and false alarms among ordinary words."""
    rng = random.Random(6)
    one = {
        "mixed letters": lambda: "".join(rng.choice("abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ") for _ in range(14)),
        "key with dashes": lambda: "-".join("".join(rng.choice("0123456789ABCDEF") for _ in range(4)) for _ in range(4)),
    }[learnt]
    machine = secrets.Automaton([secrets.form(one()) for _ in range(400)])
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(12, 20)))
    ordinary = lambda: [t for _ in range(300) for w in [word()] for t in (w, w.capitalize(), f"{w}-{w[:5]}")]
    others = secrets.Automaton([secrets.form(t) for t in ordinary()])
    found = lambda tokens: sum(secrets.looks_secret(t, [machine], others) for t in tokens) / len(tokens)
    assert found([one() for _ in range(500)]) > 0.9
    assert found(ordinary()) < 0.02
    for state, uses in enumerate(machine.uses):
        if machine.count[state] and (uses or machine.stop[state]):
            assert machine.stop[state] + sum(uses.values()) == machine.count[state]
