"""Document operators against plain Python versions, and over odd and empty tables."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doorscope.llm import (
    language_id,
    line_frequency,
    maxent_lm,
    packing,
    simhash,
    source_mix,
    token_counts,
    toxicity,
)
from doorscope.llm.bpe_model import tokenizer_path
from doorscope.llm.components import connected
BYTES = tokenizer_path(token_counts.BYTE_FILE)


def _likelihood(docs):
    return maxent_lm.score(docs, F.lit(False))


def _toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return docs.select("doc_id", toxicity.toxicity_score(docs["text"], toxicity.train(docs, labels)).alias("score"))


def _languages(docs):
    return language_id.identify(docs, language_id.train(docs))


@pytest.mark.parametrize("stage", [line_frequency.clean, simhash.keep_one, source_mix.mixed_documents])
def test_stages_keep_the_columns(stage, odd_documents, no_documents):
    assert stage(odd_documents).columns == odd_documents.columns
    kept = stage(odd_documents).collect()
    assert kept and {(r["doc_id"], r["size"], r["_key"]) for r in kept} <= {(r["doc_id"], r["size"], r["_key"]) for r in odd_documents.collect()}
    assert stage(no_documents).count() == 0


def test_shared_lines_go_and_copies_stay(spark):
    """A notice on 30 different pages is boilerplate; an article copied 30 times is not."""
    own = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(30)]
    notice = "all rights reserved by the owner of this made up site"
    rows = [(i, f"{t}\n{notice}", "a") for i, t in enumerate(own)]
    rows += [(100 + i, own[0] + " copied\n" + own[1] + " too", "b") for i in range(30)]
    rows += [(200, "one two\n" + "\n".join([notice] * 4), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in line_frequency.clean(docs).collect()}
    assert kept == {i: own[i] for i in range(30)} | {100 + i: rows[30][1] for i in range(30)}


def test_lines_are_compared_without_outer_blanks(spark):
    """Made-up pages with a notice that is indented, has trailing blanks, or ends in a digit."""
    own = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(30)]
    notice = "3 all rights reserved by the owner of this made up site 2"
    rows = [(i, f"{t}\n{' ' * (i % 3)}{notice}{chr(9) * (i % 2)}", "a") for i, t in enumerate(own)]
    kept = line_frequency.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == dict(enumerate(own))


def test_line_measures(spark):
    """Made-up texts against plain Python."""
    texts = ["a b\n a b\na b\n\n\nc #1 $2 %|<>&*", "1 x 1\n1 x 1\n 1 x 1", "é漢 b\t\n\x1c\n\x1c", "", None, " ".join("abcdefghij" * 2)]
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for row in line_frequency.assess(docs).collect():
        text = texts[row["doc_id"]] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        repeated = {i + k for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for k in range(8)}
        assert (row["n_words"], row["word_chars"]) == (len(found), sum(map(len, found)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))


def _own_words(name, n):
    return " ".join(f"{name}x{j}" for j in range(n))


def test_a_copied_page_does_not_shield_a_notice(spark):
    """Made-up pages: 30 with a notice, one of them copied 200 times."""
    notice = "all rights reserved by the owner of this made up site"
    own = [_own_words(f"w{i}", 40) for i in range(30)]
    rows = [(i, f"{own[min(i, 29)]}\n{notice}", "a") for i in range(230)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in line_frequency.clean(docs).collect()}
    assert kept == {i: own[min(i, 29)] for i in range(230)}


@pytest.mark.parametrize("shared", [1, 5])
def test_pages_that_are_mostly_template_are_rejected(spark, shared):
    """Made-up pages: 20 words of their own beside 200 shared ones, in one line or in several."""
    template = "\n".join(_own_words(f"t{k}", 200 // shared) for k in range(shared))
    rows = [(i, f"{_own_words(f'w{i}', 20)}\n{template}", "a") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = line_frequency.assess(docs).collect()
    assert {(r["kept"], r["n_removed_words"]) for r in out} == {(False, 200)}


def test_near_copies_stay(spark):
    """A made-up article in 300 copies, each with three words changed."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        lines = [_own_words(f"t{k}", 6 + 5 * k).split() for k in range(6)]
        for n, k in enumerate(rng.integers(0, 6, 3)):
            lines[k][rng.integers(len(lines[k]))] = f"changed{i}x{n}"
        rows.append((i, "\n".join(map(" ".join, lines)), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in line_frequency.clean(docs).collect()} == {r[0]: r[1] for r in rows}


def test_repeated_windows(spark):
    text = " ".join([*map(str, range(20)), *map(str, range(3, 13)), "end"])
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    assert line_frequency.assess(docs).first()["n_repeat_words"] == 20


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (50 + i % 70), "abc"[i % 3] if i % 5 else "hot") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix(docs).documents.toPandas()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, part in mixed.groupby("source_size"):
        assert part["taken"].sum() == pytest.approx(part["target"].iloc[0], rel=0.03)
    assert mixed["target"].groupby(mixed["source_size"]).first().sum() == pytest.approx(mixed["size"].sum())
    texts = source_mix.mixed_documents(docs).select(F.size(F.split(F.trim("text"), " +")).alias("n"))
    assert texts.agg(F.sum("n")).first()[0] == mixed["taken"].sum()


def test_permutation_of_blocks(spark):
    for n in (1, 2, 7, 100):
        moved = source_mix._shuffled(F.col("id"), F.lit(n).cast("long"), F.lit(3))
        assert sorted(r[0] for r in spark.range(n).select(moved).collect()) == list(range(n))


def test_masks_cover_every_close_pair():
    rng, masks = np.random.default_rng(1), simhash.covering_masks(4)
    for _ in range(3000):
        flips = sum(1 << int(i) for i in rng.choice(64, 4, replace=False))
        assert any(not flips & m for m in masks)


def test_links_match_brute_force_with_tiny_blocks(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-(2**63), 2**63 - 1, 12)
    found = {int(c) for c in centres}
    for c in centres:
        for _ in range(40):
            flips = sum(1 << int(i) for i in rng.choice(64, rng.integers(1, 5), replace=False))
            found.add(int(np.int64(c) ^ np.uint64(flips).astype(np.int64)))
    members = sorted(found)
    root = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a in members:
            for b in members:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    distinct = spark.createDataFrame([(m,) for m in members], "fingerprint long")
    links = simhash.near_links(distinct, block=8)
    got = {r["node"]: r["root"] for r in connected(links).collect()}
    assert {m: got.get(m, m) for m in members} == root


def test_posted_fingerprints_are_not_broadcast(spark, capsys):
    """Each fingerprint is posted 31 times, which Spark's estimate of the table's size leaves out."""
    simhash.near_links(spark.range(1000).toDF("fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("result", [simhash.group, simhash.keep_one])
def test_near_duplicates_are_never_built_in_the_driver(odd_documents, result, capsys):
    result(odd_documents).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_short_and_long_characters_are_split_alike():
    # Made-up text of all kinds of characters, most of them next to letters, digits and spaces.
    characters = [chr(i) for i in range(1 << 16) if not 0xD800 <= i < 0xE000]
    text = "it's we'll 12ab  \n x " + "".join(f"{c}a {c}{c}1" for c in characters)
    for part in (text, text[:500], text + "\U0001d400\U0001f600 b", ""):
        assert token_counts.pre_tokens(part) == token_counts.PRE_TOKENS.findall(part)


def test_packing_loses_nothing(odd_documents, no_documents):
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    pieces = {}
    for m in packing.pack(odd_documents, BYTES, row_length=64).collect():
        matrix = np.frombuffer(m["ids"], "<u2").reshape(m["n_rows"], 64)
        for row, ends, ids, starts in zip(matrix, m["cu_seqlens"], m["doc_ids"], m["doc_starts"], strict=True):
            for i, (doc, start) in enumerate(zip(ids, starts, strict=True)):
                pieces.setdefault(doc, {})[start] = row[ends[i] : ends[i + 1]].tolist()
    for row in odd_documents.collect():
        joined = [x for _, p in sorted(pieces.get(row["doc_id"], {}).items()) for x in p]
        assert joined == library.encode(row["text"] or "", add_special_tokens=False).ids
    assert packing.pack(no_documents, BYTES).count() == 0


def test_best_fit_takes_the_fullest_row():
    rows = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert sorted(sorted(r) for r in rows) == [[0, 2], [1, 3, 4]]


def test_likelihood_of_unigrams(spark):
    texts = ["A b b c", "b c d", "d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in maxent_lm.score(docs, F.col("doc_id") == 2).collect()}
    seen = Counter(w for t in texts[:2] for w in [*t.lower().split(), None])
    total, kinds = sum(seen.values()), len(seen)
    for i, text in enumerate(texts):
        found = [*text.lower().split(), None]
        base = sum(np.log10((seen[w] + 1) / (total + kinds + 1)) for w in found)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(found), sum(seen[w] > 0 for w in found))


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return f"{data_root}/sf0.01"


def test_model_beats_unigrams_on_held_out_text(spark, corpus):
    out = maxent_lm.document_likelihood(spark, corpus).where("held_out")
    score, base = out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_languages_of_held_out_documents(spark, corpus):
    truth = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "lang")
    out = language_id.document_languages(spark, corpus).where("held_out").join(truth, "doc_id")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_toxicity_of_held_out_documents(spark, corpus):
    truth = spark.read.parquet(f"{corpus}/labels.parquet").select("doc_id", "toxic")
    out = toxicity.document_toxicity(spark, corpus).where("held_out").join(truth, "doc_id").toPandas()
    toxic, clean = (out["score"][out["toxic"] == k].to_numpy() for k in (1, 0))
    assert (toxic[:, None] > clean).mean() + (toxic[:, None] == clean).mean() / 2 > 0.85


def test_words_are_split_at_ascii_white_space(spark):
    text = "a\x0bb\x0cc\rd\xa0e f"
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    assert line_frequency.assess(docs).first()["n_words"] == len(re.findall(r"[^\x20\x09-\x0D]+", text))
