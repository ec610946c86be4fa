"""Quality rules against a plain count over built texts."""

from __future__ import annotations

import random
import re

from tidemark.llm.quality import quality_rules, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    seen, covered = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered.update(j for i in places for j in range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n", "a\nb\na\n \n \n", "é# <b> ||", "\x0b\x0cx\x85 y z", "a " * 3000]
    for _ in range(60):
        words = rng.choices(["a", "b", "cé", "$x"], k=rng.randint(0, 80))
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in text_measures(df).collect():
        assert tuple(row[n] for n in names) == measures(row.text), row.text


def test_pages_of_one_host_lose_its_repeated_lines(spark):
    rng = random.Random(3)

    def own(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = own(30)
    rows = [(i, f"{own(60)}\n{menu}", "a") for i in range(40)]
    rows += [(100 + i, f" {menu.upper()} \n{own(5)}", "a") for i in range(3)]
    rows += [(200 + i, own(40), "a") for i in range(40)]
    # copies of a clean text say nothing about its lines
    clean = f"{own(40)}\n{own(30)}"
    rows += [(300 + i, clean, "a") for i in range(30)]
    rows += [(400, f"{menu}\n{own(5)}", "b"), (401, f"{menu}\n{own(5)}", None), (402, None, "a"), (None, own(30), "a")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, host int")
    found = quality_rules(df).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {100, 101, 102, 402}
    assert quality_rules(df.limit(0)).count() == 0


def test_lines_count_by_distinct_texts(spark):
    rng = random.Random(4)

    def own(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    # a menu of many lines, so that most lines have the same companions on all pages
    menu = "\n".join(own(6) for _ in range(20))
    rows = [(i, f"{menu}\n{own(10)}", "pages") for i in range(200)]
    # copies of one text are no reason to let the host's repeated line pass
    banner = own(30)
    rows += [(1000 + i, f"{banner}\n{own(5)}", "copies") for i in range(10)]
    copied = own(40)
    rows += [(2000 + i, copied, "copies") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rejected = {r.doc_id for r in quality_rules(df).collect() if not r.kept}
    assert rejected == {*range(200), *range(1000, 1010)}
