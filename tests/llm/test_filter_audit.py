"""Filter effects against a plain simulation of every order."""

import re
from itertools import permutations

from prodlytics.llm.filter_audit import failure_combinations, order_effects

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    long = " ".join(f"word{i}" for i in range(220))
    texts = [long, long, long + " #", long.upper(), "same " * 300, "same " * 300, "short", "short", "short", "", None,
             " \n\t", "A few WORDS & more", long + "\x0b\x0c" + "é" * 50, "x\ty\nz " * 80, "#" * 400]
    return [(i * 7 % 31, text, None if i % 5 == 4 else f"s{i % 3}", "other") for i, text in enumerate(texts)]


def failed_filters(doc, docs):
    i, text = doc[0], doc[1] or ""
    words = WORDS.findall(text)
    return {name for name, failed in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(other[0] < i and (other[1] or "") == text for other in docs),
    }.items() if failed}


def simulated(docs, labels):
    out = {}
    failures = {d[0]: failed_filters(d, docs) for d in docs}
    for part in {d[2] or "" for d in docs}:
        ids = [d[0] for d in docs if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failures[i]}
                redundant = sum(name in failures[i] and i not in left for i in ids)
                left -= gone
                removed_by[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(failures[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def effects(spark, docs, labels):
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, part string")
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    return order_effects(failure_combinations(spark, frame, known))


def test_effects_match_a_simulation(spark):
    docs = made_up_documents()
    labels = {d[0]: (d[0] % 2, int(d[0] % 3 == 0)) for d in docs[::2]} | {999: (1, 1), docs[1][0]: (None, 1)}
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in effects(spark, docs, labels).collect()}
    assert found == simulated(docs, labels) and len(found) == 600 * 4


def test_no_documents_and_rows_without_id(spark):
    assert effects(spark, [], {}).count() == 0
    rows = effects(spark, [(None, "same", "s", ""), (None, "same", "s", ""), (4, "same", "s", "")], {}).filter("filter_order = 'EABCD'").collect()
    assert {r["step"]: (r["removed"], r["kept"]) for r in rows} == {1: (0, 3), 2: (3, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0)}
