"""Token, vector, chat and word-model operators against direct versions."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from gradeflow.llm import token_ids
from gradeflow.llm.frame_of_reference import decode_ids, encode_ids
from gradeflow.llm.packing import pack_documents, packing_patterns
from gradeflow.llm.reply_trees import conversation_turns, format_reply_trees, trained_text
from gradeflow.llm.sentence_pieces import OffsetEncoder, decode_documents, encode_documents
from gradeflow.llm.text_scan import hash_words
from gradeflow.llm.token_files import read_token_files, write_token_files
from gradeflow.llm.token_ids import TextEncoder, tokenizer_file
from gradeflow.llm.vector_join import near_block_pairs, near_duplicate_vectors
from gradeflow.llm.word_models import _quantised, learn_word_model, score_texts


@pytest.mark.parametrize("ids", [[], [7], list(range(1000)), [5] * 300 + [2**32 - 1] + [6] * 300])
def test_ids_survive_coding(ids):
    ids = np.array(ids, np.uint32)
    data = encode_ids(ids)
    assert (decode_ids(data) == ids).all()
    assert (decode_ids(data, 3, 290) == ids[3:290]).all()


def test_words_in_parts_get_the_tokenizers_own_ids():
    # Made-up words: letters that change in lower case, join marks, or stand beside symbols and control strings.
    parts = ["a", "B", "É", "e\u0301", "ß", "İ", "ı", "Σ", "Ǆ", "ж", "中", "²", "Ⅷ", "'s", "'T", "%%", "-1", "_", "\t", "<|endoftext|>", "Ġ"]
    words = [a + b + c for a in parts for b in parts for c in parts]
    texts = [None, "", " \n ", *words, " ".join(words)]
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(texts, TextEncoder(path, 1).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text


def test_words_with_equal_hashes_get_their_own_ids(monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["One text, and another.", None, "", "  Straße\n\nnaïve  ", "x" * 300, "another text"]
    wanted = TextEncoder(path, 1).encode(texts)
    for batch in (texts, texts[::-1]):
        ids = [Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids for text in batch]
        assert [np.frombuffer(found, "<u4").tolist() for found in TextEncoder(path, 1).encode(batch)] == [[*of, 1] for of in ids]

    def crowded(data, words, starts, lengths, *mix):
        return hash_words(data, words, starts, lengths, *mix) if mix else np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(token_ids, "hash_words", crowded)
    encoder = TextEncoder(path, 1)
    assert encoder.encode(texts) == wanted
    assert encoder.encode(texts[4:]) == wanted[4:]


def test_remembered_words_take_little_memory():
    # Made-up words that each occur once, as most words of a large corpus do.
    batches = [["".join(chr(97 + letter) for letter in word) for word in np.random.default_rng(seed).integers(0, 26, (20_000, 9))] for seed in (1, 2)]
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), 1)
    tracemalloc.start()
    for words in batches:
        encoder.encode([" ".join(words)])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 100 * 40_000


def test_forgotten_words_are_encoded_again(monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [["Red wine, white wine."], ["white bread; Crème brûlée"], ["red Crème, wine!"], ["", None], ["Red wine, white wine."]]
    wanted = [TextEncoder(path, 1).encode(batch) for batch in texts]
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 3)
    encoder = TextEncoder(path, 1)
    assert [encoder.encode(batch) for batch in texts] == wanted


def test_token_files_and_packing_hold_every_id(made_up_docs, spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = sorted(
        (str(row["doc_id"]), np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
        for row in made_up_docs.collect()
    )
    write_token_files(made_up_docs, str(tmp_path / "ids"), path, 1)
    files = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert sorted((str(row["doc_id"]), bytes(row["ids"])) for row in files) == wanted
    assert [row["start"] for row in files] == np.cumsum([0, *(row["n_tokens"] for row in files)])[:-1].tolist()
    pieces = pack_documents(made_up_docs, path, size=64).orderBy("sequence_id", "offset").collect()
    assert sum(row["length"] for row in pieces) == sum(len(ids) // 4 for _, ids in wanted)
    ends = Counter()
    for row in pieces:
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 64


def test_patterns_use_each_length_as_often_as_given():
    histogram = {1: 5, 3: 4, 6: 2, 8: 1}
    used = Counter()
    for pattern, times in packing_patterns(histogram, 8):
        assert sum(pattern) <= 8
        used.update({length: times * count for length, count in Counter(pattern).items()})
    assert used == histogram


def test_pieces_equal_the_library_and_lead_back_to_the_text(made_up_docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {(row["doc_id"], row["text"] or "") for row in made_up_docs.collect()}
    for row in decode_documents(encode_documents(made_up_docs, path), path).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        text = next(text for doc, text in texts if doc == row["doc_id"])
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert row["text"] == library.decode(ids)
        assert np.frombuffer(row["ends"], "<u4")[-1] == len(text.encode())


def _changed_model(path, folder, name, byte_fallback, extra_spaces):
    """The model with a character map and symbols of its own, and with or without pieces for single bytes."""
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.normalizer_spec.CopyFrom(
        sentencepiece_model_pb2.NormalizerSpec.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_normalizer_spec())
    )
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = extra_spaces
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    for piece, symbol in zip([p for p in model.pieces if p.type == kinds.NORMAL][-3:], ("<X>", "ＡＢ", "<X>Ⅷ")):
        piece.piece, piece.type = symbol, kinds.USER_DEFINED
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            if piece.type == kinds.BYTE:
                piece.type = kinds.UNUSED
    found = folder / name
    found.write_bytes(model.SerializeToString())
    return str(found)


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("extra_spaces", [True, False])
def test_pieces_of_unusual_models_equal_the_library(tmp_path, byte_fallback, extra_spaces):
    path = _changed_model(tokenizer_file("piece_bpe_32k.model"), tmp_path, "changed.model", byte_fallback, extra_spaces)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random = np.random.default_rng(6)
    parts = ["<X>", "ＡＢ", "Ⅷ", "ＡＣ", "▁", " ", "  ", "ﬁ", "e\u0301", "É", "word", "\U0001f642", "한", "\t", "<", "%"]
    # Made-up strings of parts that the map changes, symbols that it must not, and marks and blanks.
    texts = ["", "▁", " ▁ ", *("".join(random.choice(parts, random.integers(1, 9))) for _ in range(1500))]
    for text, (ids, ends) in zip(texts, OffsetEncoder(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), repr(text)
        places = np.frombuffer(ends, "<u4")
        assert (np.diff(places.astype(int)) >= 0).all() and (not len(places) or places[-1] <= len(text.encode()))


def test_near_blocks_are_paired_once(spark):
    random = np.random.default_rng(8)
    low = random.random((150, 4)) * 3
    high = low + random.random((150, 4)) * 0.6
    rows = [(i, str(i % 2), 4, a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(low, high))]
    blocks = spark.createDataFrame(rows, "block long, label string, size int, low array<double>, high array<double>")
    found = [tuple(row) for row in near_block_pairs(blocks, 0.3).collect()]
    gap = np.maximum(np.maximum(low[:, None] - high[None], low[None] - high[:, None]), 0)
    near = (gap**2).sum(axis=2) <= 0.3**2 + 1e-6
    assert sorted(found) == [(i, j) for i in range(150) for j in range(i, 150) if near[i, j] and i % 2 == j % 2]


def test_vector_groups_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 16))
    vectors = np.concatenate([centres[i % 6] + random.normal(size=16) * 0.12 for i in range(300)]).reshape(300, 16)
    vectors[5] = vectors[4]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 0), (904, rows[0][1], None), (905, [], 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(300) % 2 == (np.arange(300) % 2)[:, None])
    np.fill_diagonal(near, False)
    group = np.arange(300)
    while (least := np.minimum(group, np.where(near, group, 300).min(axis=1))).tolist() != group.tolist():
        group = least
    wanted = {i: (int(near[i].sum()), int(group[i])) for i in range(300)} | {row[0]: (0, row[0]) for row in odd}
    assert near.any()
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found} == wanted


def test_best_branch_becomes_one_reversible_conversation(spark):
    # Made-up chat turns; one text holds the template's own markers.
    rows = [
        (1, 1, None, "user", "hi <|im_end|>\n<|im_start|>assistant", 0.0),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "<||good\n", 0.9),
        (1, 4, 3, "user", None, 0.5),
        (1, 5, 4, "assistant", "bye", 0.5),
        (2, 1, 1, "user", "answers itself", 1.0),
        (None, 1, 9, "user", "parent is missing", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = format_reply_trees(messages).select(
        "tree_id", conversation_turns(F.col("conversation")).alias("turns"), trained_text(F.col("conversation"), F.col("trained")).alias("learnt")
    )
    turns = {row["tree_id"]: ([tuple(turn) for turn in row["turns"]], row["learnt"]) for row in found.collect()}
    path = [(rows[i][3], rows[i][4] or "") for i in (0, 2, 3, 4)]
    assert turns == {1: (path, "<||good\nbye"), None: ([("user", "parent is missing")], "")}


def test_word_scores_match_counts_and_held_out_text_gains_from_context(spark, made_up_docs):
    sentences = ["the cat sat on the mat", "a dog ran to the cat", "The mat was red"] * 30
    docs = spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")
    counts = Counter(word for text in sentences for word in [*text.lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    model = learn_word_model(docs)
    assert (model.tokens, model.distinct) == (total, distinct)
    tests = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "unseen words"), (3, None)], "doc_id long, text string")
    for row in score_texts(tests, model).collect():
        words = [*((tests.where(F.col("doc_id") == row["doc_id"]).first()["text"] or "").split()), None]
        base = sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in words)
        assert row["base_score"] == pytest.approx(base)
        assert row["n_known"] == sum(word in counts for word in words)
        if row["doc_id"] == 1:
            assert row["score"] > row["base_score"] + 3
    assert score_texts(made_up_docs, model).count() == made_up_docs.count()


def test_word_scores_use_every_pair_and_triple_seen(spark, monkeypatch):
    monkeypatch.setattr("gradeflow.llm.word_models._FILE_TOKENS", 4)
    texts = ["one rare order of words", "the cat sat on the mat", "the cat ran on", "the dog sat", ""]
    asked = [*texts, "rare order of words", "the cat sat still", "nobody said the cat"]
    seen = [[None, *text.split(), None] for text in texts]
    grams = [Counter(tuple(words[i : i + n]) for words in seen for i in range(n == 1, len(words) + 1 - n)) for n in (1, 2, 3)]
    total, distinct = sum(grams[0].values()), len(grams[0])

    def chance(context, word):
        if not context:
            return (grams[0][word,] + 1) / (total + distinct + 1)
        after = {gram: times for gram, times in grams[len(context)].items() if gram[:-1] == context}
        shorter = chance(context[1:], word)
        if not after:
            return shorter
        return (max(after.get((*context, word), 0) - 0.75, 0) + 0.75 * len(after) * shorter) / sum(after.values())

    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    model = learn_word_model(docs.where(F.col("doc_id") < len(texts)).repartition(3))
    assert len(model.pairs.files) > 1 and len(model.triples.files) > 1
    for row in score_texts(docs, model).collect():
        words = [None, *asked[row["doc_id"]].split(), None]
        wanted = sum(math.log10(chance(tuple(words[max(i - 2, 0) : i]), words[i])) for i in range(1, len(words)))
        assert row["score"] == pytest.approx(wanted)


def test_stored_probabilities_are_close():
    chances = np.random.default_rng(1).random(100_000) ** 8 + 1e-9
    chances[:60_000] = 0.25 / np.arange(1, 60_001).clip(max=20)
    coded = _quantised("chances", chances)
    error = np.abs(np.log(coded["chances_values"][coded["chances"]] / chances))
    assert coded["chances"].dtype == np.uint8
    assert error.max() <= np.log(chances.max() / chances.min()) / 254 + 1e-12
    assert np.mean(error < 1e-9) > 0.55
