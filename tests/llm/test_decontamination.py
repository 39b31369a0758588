"""Benchmark passages against a plain search over all windows."""

import hashlib
import random
import re

import pytest

from doorscope.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain(docs, items):
    """doc_id, words, hit words and items of each document, window by window."""
    out = []
    for doc_id, text in docs:
        words = WORD.findall(lowered(text))
        hit, found = set(), set()
        for item_id, item in items:
            own = WORD.findall(lowered(item))
            n = min(10, len(own))
            for window in {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else ():
                at = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) == window]
                hit.update(i + k for i in at for k in range(n))
                found.update([str(item_id)] if at and item_id is not None else [])
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("automaton_windows", [100_000, 25])
def test_equals_plain_search(spark, automaton_windows):
    """Made-up texts of few words, so that windows overlap, repeat and stand in several items."""
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choice(["ab", "Ab", "c9", "é", "漢字"]) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 6, 10, 14]))) for i in range(12)]
    items += [(3, text(12)), (None, text(11)), (50, None), (51, " .,- "), (52, items[0][1])]
    docs = [(i, text(rng.randrange(40))) for i in range(60)]
    docs += [(100 + i, f"Xy {text(5)} {item[1].upper() if i % 2 else item[1]} zz") for i, item in enumerate(items[:12])]
    docs += [(200, None), (201, ""), (0, docs[0][1]), (None, items[2][1])]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(*x, "clash") for x in items], ITEMS),
        automaton_windows,
    ).collect()
    measured = [(r["doc_id"], r["n_words"], sum(h["last"] - h["first"] + 1 for h in r["hits"]), r["items"]) for r in found]
    assert sorted(measured, key=repr) == plain(docs, items)
    texts = dict(docs[:-2])
    for row in found:
        for hit in row["hits"] if row["doc_id"] in texts else ():
            part = texts[row["doc_id"]][hit["start"] : hit["end"]]
            words = WORD.findall(lowered(texts[row["doc_id"]]))
            assert WORD.findall(lowered(part)) == words[hit["first"] : hit["last"] + 1]
            assert not re.search(r"^[\W_]|[\W_]$", part)


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "word " * 10, "clash"), (2, "again", "clash")], ITEMS)
    rows = decontamination.find_passages(odd_documents, items).collect()
    assert len(rows) == odd_documents.count()
    assert sum(len(r["hits"]) for r in rows) == 2
    assert decontamination.find_passages(no_documents, items).count() == 0
    assert all(not r["hits"] for r in decontamination.find_passages(odd_documents, items.limit(0)).collect())


def test_documents_with_planted_items(spark, small_dir):
    found = decontamination.contaminated_documents(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()
    wanted = plain([tuple(r) for r in docs], [tuple(r) for r in items])
    assert any(n for _, _, n, _ in wanted)
    assert sorted(tuple(r) for r in found) == sorted(
        (i, n, hit, len(own), hashlib.sha256(",".join(own).encode()).hexdigest(), hit > 0) for i, n, hit, own in wanted
    )
