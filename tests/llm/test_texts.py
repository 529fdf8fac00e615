"""Text operators against direct versions on small made-up rows."""

import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gradeflow.llm import induced_sorting, repeated_text
from gradeflow.llm.host_rules import judge_documents, keep_good_documents
from gradeflow.llm.language_models import identify_languages, learn_languages
from gradeflow.llm.repeated_text import remove_repeated_text, shorten_documents
from gradeflow.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups


def _without_repeats(rows, length):
    """Brute force over all strings; rows that repeat an id stand at the same place."""
    first, covered = {}, {}
    texts = sorted({(-1 if doc is None else doc, (text or "").encode()) for doc, text in rows})
    for doc, text in texts:
        marks = covered[doc] = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first.setdefault(text[at : at + length], (doc, at)) != (doc, at):
                marks[at : at + length] = b"\1" * length
    return {doc: bytes(b for b, gone in zip(text, covered[doc]) if not gone) for doc, text in texts}


@pytest.mark.parametrize("chunk", [7, 1 << 17])
def test_repeated_text_matches_brute_force(made_up_docs, chunk, monkeypatch):
    monkeypatch.setattr(induced_sorting, "CHUNK", chunk)
    rows = [(row["doc_id"], row["text"]) for row in made_up_docs.collect()]
    wanted = _without_repeats(rows, 40)
    found = remove_repeated_text(made_up_docs, 40).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row["text"]) == wanted[-1 if row["doc_id"] is None else row["doc_id"]]
    shorter = shorten_documents(made_up_docs, 40)
    assert shorter.columns == made_up_docs.columns
    assert shorter.count() == len(rows)


def test_common_passage_is_divided_and_sorted_in_short_runs(spark, monkeypatch):
    passage = " ".join(f"common{i}" for i in range(12))
    rows = [(i, f"{'start' * (i % 4)} {i % 7} {passage} {i % 5} {'end' * (i % 3)} of text {i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = []
    sort = induced_sorting.SuffixSorter._sorted
    monkeypatch.setattr(induced_sorting.SuffixSorter, "_sorted", lambda self, at: sizes.append(len(at)) or sort(self, at))
    monkeypatch.setattr(induced_sorting, "CHUNK", 5)
    monkeypatch.setattr(induced_sorting, "RUN", 10)
    fragments = pa.RecordBatch.from_pydict({"doc": [i for i, _ in rows], "start": [0] * len(rows), "text": [text.encode() for _, text in rows]})
    found = set(zip(*(part.tolist() for part in repeated_text.repeated_windows(iter([fragments]), 40))))
    first = {}
    places = [(i, at, text[at : at + 40]) for i, text in rows for at in range(len(text) - 39)]
    assert found == {(i, at) for i, at, window in places if first.setdefault(window, (i, at)) != (i, at)}
    assert max(sizes) <= 10
    wanted = _without_repeats(rows, 40)
    monkeypatch.setattr(repeated_text, "_CROWDED", 3)
    for row in remove_repeated_text(docs, 40).collect():
        assert bytes(row["text"]) == wanted[row["doc_id"]]


def test_a_string_in_most_texts_is_no_single_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_SAMPLED_TEXTS", 1.0)
    random = np.random.default_rng(2)
    letters = lambda count: "".join(random.choice(list("abcdefgh"), count))
    # Made-up texts: one string stands in all of them, each time in other surroundings.
    common = letters(60)
    rows = [(i, letters(80) + common + letters(80)) for i in range(300)] + [(300, letters(5) + common + letters(70))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    keyed = docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("binary").alias("text"))
    anchors = repeated_text._common_anchors(keyed, 100)
    assert anchors
    # Such few rows would otherwise be put together in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        settled = repeated_text._settle_fragments(repeated_text._find_fragments(keyed, 100), anchors)
        dealt = settled.where(F.col("anchor").isin(anchors)).select("anchor", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for anchor in anchors:
        tasks = Counter(row["task"] for row in dealt if row["anchor"] == anchor)
        assert max(tasks.values()) < sum(tasks.values()) / 2
    wanted = _without_repeats(rows, 50)
    for row in remove_repeated_text(docs, 50).collect():
        assert bytes(row["text"]) == wanted[row["doc_id"]]


def test_common_phrases_are_no_reason_to_compare_texts(spark):
    random = np.random.default_rng(5)
    letters = lambda count: "".join(random.choice(list("abcdefgh"), count))
    # Made-up texts that share a phrase far shorter than what counts as repeated.
    phrase = letters(40)
    docs = spark.createDataFrame([(i, (letters(90) + phrase + letters(90)).encode()) for i in range(200)], "doc long, text binary")
    assert repeated_text._settle_fragments(repeated_text._find_fragments(docs, 100), []).count() == 0


def test_an_anchor_is_divided_only_if_it_would_fill_a_task(spark):
    # Made-up fragments: one anchor has 1,500 of them, another 9,000 of three million.
    anchor = F.when(F.col("id") < 1500, -1).when(F.col("id") < 10_500, -2).otherwise(F.col("id"))
    fragments = spark.range(3_000_000).select(anchor.alias("anchor"))
    assert [row["anchor"] for row in repeated_text._crowded_anchors(fragments).collect()] == [-2]
    few = fragments.where("anchor < 20000")
    assert {row["anchor"] for row in repeated_text._crowded_anchors(few).collect()} == {-1, -2}


def test_suffixes_come_sorted_with_their_common_prefixes(monkeypatch):
    monkeypatch.setattr(induced_sorting, "CHUNK", 5)
    text = b"banana bandana banana\xffabracadabra banana"
    depth = 12
    spare = np.frombuffer(text + b"\xff" * (depth + 8), np.uint8)
    with tempfile.TemporaryDirectory() as folder:
        entries = np.concatenate(list(induced_sorting.SuffixSorter(spare, folder, depth).descending()))
    suffixes = [bytes(spare[at : at + depth]) for at in entries["at"]]
    assert sorted(entries["at"]) == list(range(len(text) + 1))
    inside = entries["at"] < len(text) - depth
    ordered = [suffix for suffix, whole in zip(suffixes, inside) if whole]
    assert ordered == sorted(ordered, reverse=True)


def test_simhash_groups_match_all_pairs(made_up_docs, spark, monkeypatch):
    base = [f"w{i}" for i in range(300)]
    variants = [(100 + i, " ".join([*base[:i], "changed", *base[i + 1 :]]), "d", 0) for i in range(90)]
    docs = made_up_docs.union(spark.createDataFrame(variants, made_up_docs.schema))
    rows = [(row["doc_id"], fingerprint((row["text"] or "").encode(), 3)) for row in docs.collect()]
    marks = sorted({mark for _, mark in rows})
    group = {mark: {mark} for mark in marks}
    for i, a in enumerate(marks):
        for b in marks[i + 1 :]:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for mark in group[b]:
                    group[mark] = group[a]
    least = lambda mark: min((doc for doc, own in rows if own in group[mark] and doc is not None), default=None)
    wanted = sorted((str(doc), least(mark)) for doc, mark in rows)
    for paired in (64, 2):
        monkeypatch.setattr("gradeflow.llm.simhash.PAIRED_BLOCK", paired)
        found = near_duplicate_groups(docs).collect()
        assert sorted((str(row["doc_id"]), row["component_id"]) for row in found) == wanted
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.where("doc_id is not null").collect()) == sorted({own for _, own in wanted if own is not None})


def test_texts_without_own_id_keep_what_only_they_hold(spark):
    # Made-up rows whose ids are missing or repeated though their texts have nothing in common.
    texts = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abcde"]
    rows = [(None, texts[0] + texts[1]), (None, texts[2] + texts[0]), (5, texts[3]), (5, texts[4]), (5, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [bytes(row["text"]).decode() for row in remove_repeated_text(docs, 40).collect()]
    assert len(left) == 5
    for text, times in zip(texts, (1, 1, 1, 1, 2)):
        assert sum(text in own for own in left) == times
    assert sorted(row["text"] for row in keep_one_per_group(docs).collect()) == sorted({text for _, text in rows})


def test_quality_keeps_good_texts_and_drops_bad_hosts(spark, made_up_docs):
    good = " ".join(f"word{i}" for i in range(50))
    rows = [(i, good, "good", 0) for i in range(20)] + [(100 + i, "bad" if i else good, "bad", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, made_up_docs.schema)
    kept = {row["doc_id"] for row in judge_documents(docs).where("kept").collect()}
    assert kept == set(range(20)) == {row["doc_id"] for row in keep_good_documents(docs).collect()}
    assert judge_documents(made_up_docs).count() == made_up_docs.count()


def test_hosts_of_symbols_or_repeated_lines_are_dropped(spark):
    # Made-up junk that has enough different words to pass by itself.
    words = [f"word{i}" for i in range(40)]
    texts = {"good": " ".join(words), "symbols": "#$ ".join(words), "lines": "\n".join([*words, *words[::-1]])}
    rows = [(100 * n + i, text, host) for n, (host, text) in enumerate(texts.items()) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge_documents(docs)
    assert judged.where("base_failed").count() == 0
    assert {row["host"] for row in judged.where("kept").collect()} == {"good"}
    assert {row["source"] for row in keep_good_documents(docs).collect()} == {"good"}


def test_languages_are_told_apart_and_blank_texts_are_unknown(spark, made_up_docs):
    # Made-up words of two invented languages.
    one, two = "kalo mira tano veki sola", "schrund pfelk dwurst glimpf zwack"
    rows = [(i, " ".join(np.random.default_rng(i).permutation((one if i % 2 else two).split() * 6)), "xa" if i % 2 else "xb") for i in range(60)]
    models = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "mira sola kalo"), (2, "pfelk zwack"), (3, None), (4, "12 ²!"), (5, "")], "doc_id long, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in identify_languages(texts, models).collect()}
    assert found == {1: "xa", 2: "xb", 3: "und", 4: "und", 5: "und"}
    assert identify_languages(made_up_docs, models).count() == made_up_docs.count()


def test_texts_in_unlearned_languages_are_rejected_and_held_out_ones_stay(spark):
    # Made-up languages of random words from a few syllables each; in each learnt one, one long text
    # that measures what texts need (by its id) has the wrong label.
    syllables = {"xa": "ka lo mi ra ta no ve ki so la".split(), "xb": "er un ste ben ich dor gen wal ab tin".split(), "xc": "oq uzz yth ewk ixp agh omb ulf yrn edz".split()}

    def text(lang, seed, words):
        draw = np.random.default_rng(seed)
        return " ".join("".join(draw.choice(syllables[lang], draw.integers(1, 4))) for _ in range(words))

    rows = [(i, text(lang, i, 20 + i % 100), lang) for i in range(400) for lang in ("xa", "xb")]
    rows += [(1003, text("xc", 1003, 5000), lang) for lang in ("xa", "xb")]
    models = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, text(lang, 5000 + i, words), lang) for lang in syllables for words in (20, 80, 400) for i in range(20)]
    found = identify_languages(spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(tests)], "doc_id long, text string"), models)
    rejected = Counter(tests[row["doc_id"]][2] for row in found.where("rejected").collect())
    assert rejected["xc"] == 60
    assert rejected["xa"] + rejected["xb"] <= 4


def test_empty_tables_give_no_rows(made_up_docs):
    empty = made_up_docs.limit(0)
    nothing = learn_languages(empty.selectExpr("*", "source as lang"))
    for result in (remove_repeated_text(empty), near_duplicate_groups(empty), judge_documents(empty), identify_languages(empty, nothing)):
        assert result.count() == 0


def test_fingerprints_and_groups_follow_their_definition(spark, monkeypatch):
    monkeypatch.setattr("gradeflow.llm.simhash.COMMON_SHARE", 0.05)
    words = [f"w{i}" for i in range(60)]
    # Made-up texts: most are copies of one, one of them in capitals; some have few words or none.
    rows = [(i, " ".join(words)) for i in range(30)] + [(30, "W0 " + "\t".join(words[1:])), (31, "one two"), (32, None), (33, " \n"), (34, "w1 w2 w3 w4")]
    rows += [(40 + i, " ".join(words[i:] + words[:i])) for i in range(1, 12)]

    def mark(text):
        tokens = (text or "").lower().split()
        shingles = [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = {name: mark(text) for name, text in rows}
    group = {name: name for name in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["fingerprint"] % 2**64, row["component_id"]) for row in found) == sorted((n, marks[n], group[n]) for n in marks)
