"""The filter audit against a plain run of every order on small made-up documents."""

import re
from itertools import permutations

from renewscope.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text, copy):
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}


def plain_audit(rows, good, toxic):
    """Every filter order applied document by document."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    docs = [(i, lang or "", fails(text or "", i is not None and i > first[text or ""])) for i, text, lang in rows]
    out = {}
    for part in {d[1] for d in docs}:
        own = [d for d in docs if d[1] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[2][f]]
                failing = sum(d[2][f] for d in own)
                left = [d for d in left if not d[2][f]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(d[2][f] and sum(d[2].values()) == 1 for d in own),
                                                   sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(total[f])
    return out


def test_against_every_order_applied_in_turn(spark):
    long = " ".join(f"word{i}" for i in range(200))
    texts = [None, "", " \n ", long, long, long, long + " #", long.upper(), "Aa bb " * 150, "Aa bb " * 150, "AB $ " * 120, "é É " * 250, long + "\x0b", "a b c"]
    rows = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)] + [(3, long, "en"), (None, long, "en"), (None, "no id", "fr"), (90, "", "en")]
    labels = [(3, 1, 0), (4, 1, 1), (5, 0, 1), (8, 1, None), (10, None, 1), (77, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, part string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.filter_audit(docs, marks).collect()}
    assert got == plain_audit(rows, {3, 4, 8}, {4, 5, 10})
    assert filter_audit.filter_audit(docs.limit(0), marks).count() == 0


def test_shapley_values_add_up_to_what_all_filters_remove():
    potential = filter_audit.potentials([0, 3, 5, 6], 2)
    assert potential[3] - potential[2] + potential[3] - potential[1] == 2 * 6
