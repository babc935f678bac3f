"""Near copies, shared lines, benchmark leaks and nearest vectors against brute force."""

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from docmarts.llm import decontaminate, jaccard_join, line_dedup, nearest_vectors

WORDS = [f"w{i}" for i in range(400)]


def text_of(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def brute_components(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    part = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = part[b], part[a]
            part = [new if p == old else p for p in part]
    least = lambda p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None)
    return sorted((str(r[0]), len(s), str(least(p) if s else r[0])) for r, s, p in zip(rows, sets, part))


def test_near_copies_match_brute_force(frame):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One\ttwo"), (None, "one two"), (5, "a b c d e f g h"),
            (6, "a b c d e f g h i"), (7, "a b c d e f g h i j"), (7, "a b c d e f g h i j"), (8, "x " * 500)]
    for base in range(12):  # groups of copies with more and more changed words, also ones that must not link
        words = text_of(rng, rng.choice([6, 9, 14, 40, 300])).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2 * max(len(words) // 60, 1)):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            rows.append((100 * base + copy + 10, " ".join(changed)))
    got = jaccard_join.similar_documents(frame(rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == brute_components(rows)


def test_one_document_of_each_group_stays(frame):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (3, "other text"), (4, ""), (5, None)]
    kept = jaccard_join.without_near_copies(frame(rows))
    assert kept.columns == frame(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert jaccard_join.without_near_copies(frame([])).count() == 0


def test_passages_go_from_later_documents(frame):
    rng = random.Random(1)
    lines = [text_of(rng, 30) for _ in range(4)]
    rows = [(1, "\n".join(["start", *lines, "end"])),
            (2, "\n".join(["own words here", *lines[:2], "", "short", "kept"])),
            (3, lines[3] + "\nonly thirty words are shared here"), (4, "\n".join(lines)), (5, None), (6, ""), (None, "\n".join(lines)),
            (7, "start\nend")]
    got = {r.doc_id: r for r in line_dedup.without_repeats(frame(rows)).collect()}
    assert got[1].text == rows[0][1]
    assert got[2].text == "own words here\n\nshort\nkept" and got[2].removed_lines == 2
    assert got[3].text == rows[2][1] and got[7].text == "start\nend"
    assert got[4].text == "" and got[None].text == "" and got[5].text is None and got[6].text == ""


def test_repeated_lines_inside_a_passage_count_and_go(frame):
    a, b, c = (text_of(random.Random(i), n) for i, n in enumerate((12, 9, 18)))
    copy = "\n".join([a, b, b, b, b, c])
    rows = [(1, copy), (2, copy), (3, "\n".join(["own", copy, "", "more", copy, "end"]))]
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(frame(rows)).collect()}
    assert got == {1: copy, 2: "", 3: "own\n\nmore\nend"}


def test_passages_go_whose_lines_first_stand_in_different_documents(frame):
    lines = [text_of(random.Random(i), 15) for i in range(6)]
    rows = [*((i, "\n".join(lines[2 * i - 2:2 * i])) for i in (1, 2, 3)), (4, "\n".join(lines)), (5, "\n".join(lines))]
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(frame(rows)).collect()}
    assert got == {**dict(rows), 5: ""}


def test_passages_go_in_any_order(frame):
    long, short = text_of(random.Random(1), 60), "\n".join(text_of(random.Random(i), 26) for i in (2, 3))
    rows = [(1, f"{long}\nbetween\n{short}"), (2, f"{short}\nown\n{long}")]
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(frame(rows)).collect()} == {1: rows[0][1], 2: "own"}


def lines_in_earlier_passages(texts, min_words):
    """For each text the places of its lines in runs of ``min_words`` words that a text before it has, too."""
    for n, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for other in (t.split("\n") for t in texts[:n]):
            for i, j in product(range(len(lines)), range(len(other))):
                k = 0
                while i + k < len(lines) and j + k < len(other) and lines[i + k] == other[j + k]:
                    k += 1
                if len(" ".join(lines[i:i + k]).split()) >= min_words:
                    gone.update(range(i, i + k))
        yield gone


def test_passages_match_brute_force(frame):
    rng = random.Random(8)
    lines = ["", " ", *(text_of(rng, n) for n in (1, 2, 3, 5, 8, 12))]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) + "\nown" for _ in range(150)]
    got = {r.doc_id: r for r in line_dedup.without_repeats(frame(list(enumerate(texts))), 20).collect()}
    for i, gone in enumerate(lines_in_earlier_passages(texts, 20)):
        assert got[i].text == "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)
        assert got[i].removed_lines == len(gone)


def edit_distance_to_part(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_items_are_found_exactly_within_their_errors():
    rng = random.Random(2)
    items = [(i, decontaminate.plain(text_of(rng, rng.choice([15, 40])))) for i in range(5)]
    finder = decontaminate.Finder(items, 0.08, 40)
    for _ in range(120):
        item_id, item = rng.choice(items)
        changed = list(item)
        for _ in range(rng.randint(0, int(len(item) * 0.12))):
            changed[rng.randrange(len(changed))] = rng.choice(["", "q", "zz"])
        text = decontaminate.plain(f"{text_of(rng, 20)} {''.join(changed)} {text_of(rng, 5)}")
        within = edit_distance_to_part(item, text) <= int(len(item) * 0.08)
        assert (item_id in {hit[0] for hit in finder.find(text)}) == within


def test_leaks_over_tables(spark, frame):
    item = "The quick brown fox jumps over the lazy dog, twice a day and once at night."
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    rows = [(1, f"Before. {item.upper()} After."), (2, "nothing"), (3, None), (4, ""), (None, item)]
    found = decontaminate.contaminations(frame(rows), benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id, r.distance) for r in found) == [("1", 1, 0), ("None", 1, 0)]
    assert sorted(r.doc_id for r in decontaminate.uncontaminated(frame(rows), benchmark).collect()) == [2, 3, 4]
    assert decontaminate.contaminations(frame(rows), benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_unchanged_words(spark, frame):
    benchmark = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "é 7"), (3, "?!")], "item_id long, text string")
    rows = [(1, "Question: who  wrote EMMA"), (2, "“Who wrote Emma?” they asked"), (3, "who wrote emmas"), (4, "who wrote Emm"),
            (5, "Who wrote Emmaé"), (6, "é 77, then é 7."), (7, "ñé 7"), (8, "?!")]
    found = decontaminate.contaminations(frame(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, 1, 0), (2, 1, 0), (6, 2, 0)]
    assert sorted(r.doc_id for r in decontaminate.uncontaminated(frame(rows), benchmark).collect()) == [3, 4, 5, 7, 8]


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 24)) + 4 * rng.normal(size=(10, 24))[rng.integers(0, 10, 1500)]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0, 2.0]), (None, rows[0][1]),
           (9006, rows[0][1]), (9007, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors.neighbours(table, table.where("vec_id % 50 = 0"), least_blocks=4).collect()
    ids = np.array([*range(1500), 9006, 9007])
    all_points = np.concatenate([points, points[:1], points[:1]])
    hits = 0
    for q in range(0, 1500, 50):
        distance = np.sqrt(((all_points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = ids[np.lexsort([ids, distance])[:10]]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0][:2] == [9006, 9007]


@pytest.mark.parametrize("n", [2000, 10000, 50000])
def test_recall_in_large_blocks_without_clusters(spark, n):
    points = np.random.default_rng(n).standard_normal((n, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    column = pa.ListArray.from_arrays(np.arange(0, 64 * n + 1, 64, dtype=np.int32), points.ravel())
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": column}))
    got = nearest_vectors.neighbours(table, table.where(f"vec_id % {n // 50} = 0"), least_blocks=1).collect()
    hits = 0
    for q in range(0, n, n // 50):
        distance = ((points - points[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.93 * 500


@pytest.mark.parametrize("n", range(1, 12))
def test_light_sets_share_a_subset_exactly_when_linked(n):
    rng = np.random.default_rng(n)
    keys = lambda s, m: {k for c in jaccard_join.subset_sizes(len(s), 80) for k in jaccard_join.subset_keys(s, c).tolist()
                         if c >= jaccard_join.overlap(len(s), m, 80)}
    for _ in range(60):
        a = np.sort(rng.choice(14, n, replace=False)).astype(np.uint64)
        b = np.sort(rng.choice(14, rng.integers(1, 12), replace=False)).astype(np.uint64)
        both = len(np.intersect1d(a, b))
        assert bool(keys(a, len(b)) & keys(b, len(a))) == (100 * both >= 80 * (len(a) + len(b) - both))


def test_marked_rows_hold_all_wanted_keys(spark):
    keys = [0, -1, 1, 32767, 32768, 2**63 - 1, -2**63, 123456789012345]
    marks = jaccard_join._marks(spark.createDataFrame([(k,) for k in keys], "row_key long"))
    batch = pa.RecordBatch.from_arrays([pa.array([*keys, 5, 70000])], names=["row_key"])
    assert jaccard_join._marked(batch, marks).column("row_key").to_pylist() == keys
