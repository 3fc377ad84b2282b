"""Phrases and title groups against plain versions of them."""

import math
import re
from collections import Counter

from linecraft.plans.duplicates import catalog_duplicates, catalog_duplicates_query, one_edit_apart
from linecraft.plans.phrases import frequent_phrases, frequent_phrases_query
from linecraft.plans.stored import catalog_upsert_query

from helpers import bag, lines_df


def plain_phrases(lines, least=5, share=1000):
    lines = {re.sub(r"\r\Z", "", x) for x in lines}
    held, found = Counter(), Counter()
    for line in lines:
        words = [w for w in line.split(" ") if w]
        held.update(set(words))
        found.update({tuple(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)})
    n_lines = len(lines)
    return [(" ".join(p), len(p), n, math.log(n / n_lines) - sum(math.log(held[w] / n_lines) for w in p))
            for p, n in found.items() if n >= least and n * share >= n_lines]


def test_phrases_match_counting_all_runs(spark):
    lines = [f"a b a b c {i}" for i in range(6)] + [f"x{i} a b  c\r" for i in range(4)] + ["", " ", "a b a b c 1"]
    for share in (2, 1000):
        assert bag(frequent_phrases(lines_df(spark, lines), share=share).collect()) == bag(plain_phrases(lines, share=share))
    assert frequent_phrases(lines_df(spark, lines[:2])).count() == 0


def test_phrases_of_the_text_files(spark, small_folder, duck):
    lines = [x for x, in duck.execute("SELECT line FROM corpus_lines WHERE length(line) < 400").fetchall()]
    some = lines_df(spark, lines)
    assert bag(frequent_phrases(some).collect()) == bag(plain_phrases(lines))
    assert frequent_phrases_query(spark, small_folder).count() > 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_groups(items):
    plain = {i: re.sub(" +", " ", t.lower().strip(" ")) for i, t in items if t}
    plain = {i: t for i, t in plain.items() if t}
    group = {i: i for i in plain}
    near = {t: [i for i, u in plain.items() if abs(len(t) - len(u)) < 2 and re.sub("[^0-9]", "", t)
                == re.sub("[^0-9]", "", u) and (t == u or edits(t, u) == 1)] for t in set(plain.values())}
    changed = True
    while changed:
        changed = False
        for i, t in plain.items():
            least = min(group[j] for j in near[t])
            changed |= least < group[i]
            group[i] = least
    size = Counter(group.values())
    return [(i, t, group[i]) for i, t in items if i in group and size[group[i]] > 1]


def test_titles_with_one_typing_error_are_grouped(spark):
    # Titles made up for the test, with typing errors.
    titles = ["The Sea", "the  sea ", "The Sera", "The era", "The Tea", "Rocket 2", "Rocket 3", "Rockets 2", "Roket 2",
              "ab", "ba", "a", "b", "", None, " ", "é", "Éé", "Alone in the Dark", "Alone in teh Dark", "Part 12",
              "Part 1 2", "Part 21"]
    items = list(enumerate(titles, 10))
    df = spark.createDataFrame(items, "item_id bigint, title string")
    assert bag(catalog_duplicates(df).collect()) == bag(plain_groups(items))
    assert catalog_duplicates(df.limit(0)).count() == 0


def test_groups_of_the_catalog(spark, small_folder):
    items = [(r.item_id, r.title) for r in catalog_upsert_query(spark, small_folder).collect()]
    assert bag(catalog_duplicates_query(spark, small_folder).collect()) == bag(plain_groups(items))


def test_titles_are_not_sent_through_the_driver(spark, capsys):
    titles = spark.createDataFrame([(1, "a film"), (2, "a fil"), (3, "b film")], "node bigint, plain string").checkpoint()
    links = one_edit_apart(titles)
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {frozenset(r) for r in links.collect()} == {frozenset((1, 2)), frozenset((1, 3))}
